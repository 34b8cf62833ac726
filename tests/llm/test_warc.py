import gzip
import hashlib
from pathlib import Path

from hypothesis import given
from hypothesis import strategies as st

from gavel.llm.warc import merge_captures, merge_runs, read_archives, write_archives


@given(st.lists(st.lists(st.integers(0, 9)), max_size=9))
def test_loser_tree_merges_like_sorting(runs):
    runs = [sorted(run) for run in runs]
    expected = sorted((value, run, at) for run, items in enumerate(runs) for at, value in enumerate(items))
    assert [(runs[run][at], run, at) for run, at in merge_runs(runs)] == expected


def test_round_trip_and_global_order(spark, tmp_path):
    long, other = "<p>é</p>" * 40, "x" * 100
    rows = [(9, "http://b.com/1", long), (3, "http://a.b.com/2?x=1", long), (5, "http://b.com/1", long), (4, "u", "short"), (6, "u", "short")]
    rows += [(7, None, None), (8, "http://b.com/\r\nx", ""), (10, "http://z.com", other), (None, "http://z.com", other), (10, "http://z.com", other)]
    rows += [(100 + i, f"http://h{i % 7}.com/{i % 3}", f"{i}" * 50) for i in range(60)]
    pages = spark.createDataFrame([(*r, "extra") for r in rows], "page_id int, url string, html string, first string").repartition(5)
    folder = f"{tmp_path}/warc"
    got = merge_captures(read_archives(write_archives(pages, folder), folder)).orderBy("range_no", "range_at").collect()
    assert len(got) == len(rows)
    order = [(r.url_key, r.captured_at, r.page_id is not None, r.page_id or 0) for r in got]
    assert order == sorted(order)
    texts = {i: (t or "").encode() for i, _, t in rows}
    for r in got:
        assert (r.payload_bytes, r.payload_digest) == (len(texts[r.page_id]), hashlib.sha256(texts[r.page_id]).hexdigest())
    assert {(r.page_id, r.refers_to) for r in got if r.record_type == "revisit"} == {(9, 3), (5, 3), (None, 10)}
    data = b"".join(gzip.decompress(p.read_bytes()) for p in Path(folder).iterdir())
    assert data.count(b"WARC/1.1\r\n") == len(rows) and data.count(long.encode()) == 1


def test_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id int, url string, html string")
    assert merge_captures(read_archives(write_archives(pages, f"{tmp_path}/w"), f"{tmp_path}/w")).count() == 0
