"""Vehicle identity groups equal a union-find over the same links, also on long chains."""

import datetime as dt

from support import tables_dir

from gavel import schemas
from gavel.operators.identity import vehicle_identity_groups


def _union_find(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for vin, plate, state in rows:
        parent.setdefault(vin, vin)
        if plate is not None and state is not None:
            by_key.setdefault((plate, state), []).append(vin)
    for vins in by_key.values():
        for other in vins[1:]:
            a, b = find(vins[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for vin in parent:
        groups.setdefault(find(vin), []).append(vin)
    return {vin: (min(members), len(members)) for members in groups.values() for vin in members}


def _check(spark, staging):
    rows = [(r["vin"], r["license_plate"], r["state"]) for r in staging.collect()]
    expected = _union_find(rows)
    got = {r["vin"]: (r["group_id"], r["group_size"]) for r in vehicle_identity_groups(staging).collect()}
    assert got == expected


def test_groups_match_union_find(spark):
    _check(spark, spark.read.parquet(f"{tables_dir('odd')}/auction_list_staging.parquet"))


def test_long_chain_converges(spark):
    n = 64
    rows = []
    for i in range(n):
        vin = f"V{n - i:05d}"
        rows.append((1, 2015, None, f"P{i}", "NY", vin, None, dt.date(2024, 1, 1), None, 1, "u"))
        rows.append((1, 2015, None, f"P{i + 1}", "NY", vin, None, dt.date(2024, 1, 1), None, 1, "u"))
    rows.append((1, 2015, None, None, "NY", "LONE", None, dt.date(2024, 1, 1), None, 1, "u"))
    _check(spark, spark.createDataFrame(rows, schemas.AUCTION_LIST_STAGING))
