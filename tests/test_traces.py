"""Differences between table versions, and documents followed through all steps."""

from collections import Counter

import pytest
from support import tables_dir

from gavel.operators.quality import table_changes
from gavel.plans import reports, runs


def test_copies_and_nulls_are_counted(spark):
    before = [("a", 1), ("a", 1), ("a", None), (None, None), ("same", 2), ("same", 2), ("gone", 3)]
    after = [("a", 1), ("a", None), ("a", None), (None, None), ("same", 2), ("same", 2), ("new", 4)]
    found = table_changes(spark.createDataFrame(before, "k string, v int"), spark.createDataFrame([(v, k) for k, v in after], "v int, k string"))
    assert {tuple(row) for row in found.collect()} == {("a", 1, 2, 1), ("a", None, 1, 2), ("gone", 3, 1, 0), ("new", 4, 0, 1)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rebuild_changes_equal_a_count_of_both_versions(spark, scale):
    folder = tables_dir(scale)
    before = Counter(map(tuple, reports.read_input(spark, folder, "auction_list_staging").collect()))
    after = Counter(map(tuple, runs.rebuild_staging(spark, folder).collect()))
    found = runs.rebuild_changes(spark, folder).collect()
    assert {tuple(row) for row in found} == {(*row, before[row], after[row]) for row in before | after if before[row] != after[row]}
    assert found


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_traces_agree_with_each_step(spark, scale):
    folder = tables_dir(scale)
    table = lambda name: reports.read_input(spark, folder, name).collect()
    found = reports.trace_documents(spark, folder).collect()
    rows = {row["url"]: row for row in found}
    linked = {row["url"] for row in reports.extract_links(spark, folder).collect()}
    admitted = {row["url"]: row["admitted"] for row in reports.admit_documents(spark, folder).collect()}
    status = {row["url"]: row["status"] for row in reports.ledger_latest_status(spark, folder).collect()}
    staging, vins = table("auction_list_staging"), {row["vin"] for row in table("auction_list_decoded")}
    staged, decoded = Counter(row["url"] for row in staging), Counter(row["url"] for row in staging if row["vin"] in vins)
    content = {row["url"] for name in ("document_cells", "document_pages") for row in table(name)}
    assert len(found) == len(rows) and rows.keys() == linked | admitted.keys() | status.keys() | staged.keys() | content
    assert sum(row["staged_lots"] for row in found) == len(staging)
    for url, row in rows.items():
        assert (row["linked"], row["fetched"], row["admitted"]) == (url in linked, url in admitted, admitted.get(url, False))
        assert (row["last_status"], row["staged_lots"], row["decoded_lots"]) == (status.get(url), staged[url], decoded[url])
    # The ingest job reads the same lots from its candidates.
    ingested = Counter(row["url"] for row in runs.ingest_auctions(spark, folder).collect())
    assert ingested and all(rows[url]["read_lots"] == lots for url, lots in ingested.items())
