"""Decode operators and job: lowest-ordinal values, sentinel filling, drift report, reruns."""

from support import tables_dir

from gavel import schemas
from gavel.operators import decode
from gavel.plans import jobs
from gavel.sources.tables import TableStore


def _attrs(spark, rows):
    return spark.createDataFrame(rows, schemas.VIN_ATTRIBUTES)


def test_first_ordinal_wins_even_when_null(spark):
    attrs = _attrs(spark, [("V1", 1, "Make", None), ("V1", 2, "Make", "B"), ("V1", 3, "Model", ""), ("V1", 4, "Trim", "T")])
    vins = spark.createDataFrame([("V1",), ("V2",)], "vin string")
    rows = {r["vin"]: r for r in decode.attributes_wide(vins, attrs).collect()}
    assert rows["V1"]["make"] == "Not Applicable"
    assert rows["V1"]["model"] == ""
    assert rows["V1"]["trim"] == "T"
    assert all(rows["V2"][c] == "Not Applicable" for c, _ in schemas.DECODED_ATTRIBUTES)


def test_unknown_variables_are_reported_not_added(spark):
    attrs = _attrs(
        spark,
        [("V1", 1, "Make", "A"), ("V1", 2, "Mak", "x"), ("V1", 3, "Color", "red"), ("V1", 4, "make", "lower"), ("V2", 1, "Make", "B")],
    )
    vins = spark.createDataFrame([("V1",), ("V2",)], "vin string")
    wide = decode.attributes_wide(vins, attrs)
    drift = sorted(tuple(r) for r in decode.drift_rows(vins, attrs).collect())
    assert drift == [
        ("V1", "Color", "red"), ("V1", "Mak", "x"), ("V1", "make", "lower"),
        ("V2", "Color", "Not Applicable"), ("V2", "Mak", "Not Applicable"), ("V2", "make", "Not Applicable"),
    ]
    decoded = {r["vin"]: r["make"] for r in decode.decoded_rows(wide).collect()}
    assert decoded == {"V1": "A", "V2": "B"}


def test_any_number_of_unknown_variables_is_reported(spark):
    attrs = _attrs(spark, [("V1", i, f"Variable {i}", str(i)) for i in range(1, 10_501)])
    drift = decode.drift_rows(spark.createDataFrame([("V1",), ("V2",)], "vin string"), attrs)
    assert drift.count() == 21_000
    assert drift.filter("vin = 'V1' and column = 'Variable 10500'").first()["value"] == "10500"


def test_stop_between_the_writes_loses_no_drift(spark, scratch):
    folder = tables_dir("sf0.001")
    expected = jobs.decode_vins(spark, folder, TableStore(spark, f"{scratch}/whole", seed_dir=folder))
    store = TableStore(spark, f"{scratch}/stopped", seed_dir=folder)
    store.append("schema_drift_report", jobs.decode_batch(spark, folder, store).drift)
    jobs.decode_vins(spark, folder, store)
    for table, rows in (("schema_drift_report", expected.drift), ("auction_list_decoded", expected.decoded)):
        assert sorted(map(str, store.read_appends(table).collect())) == sorted(map(str, rows.collect()))


def test_decode_job_rerun_and_rebuild_agree(spark, scratch):
    folder = tables_dir("sf0.01")
    store = TableStore(spark, scratch, seed_dir=folder)
    pending_before = {r["vin"] for r in decode.pending_vins(store.read("auction_list_staging"), store.read("auction_list_decoded")).collect()}
    first = jobs.decode_vins(spark, folder, store)
    rows = {r["vin"]: r.asDict() for r in first.decoded.collect()}
    assert set(rows) == pending_before
    assert jobs.decode_vins(spark, folder, store).decoded.count() == 0
    assert {r["vin"] for r in first.drift.select("vin").distinct().collect()} <= pending_before
    rebuilt = {r["vin"]: r.asDict() for r in jobs.redecode_all_vins(spark, folder, store).collect()}
    with_rows = {r["vin"] for r in spark.read.parquet(f"{folder}/vin_attributes.parquet").select("vin").distinct().collect()}
    for vin, row in rows.items():
        if vin in with_rows:
            assert rebuilt[vin] == row
    assert all(v is not None for row in rebuilt.values() for v in row.values())
