"""Waiting streams give the same rows however their files arrive, and as a plain search through all rows."""

import datetime as dt
import os
import random

import pyarrow.parquet as pq
import pytest
from support import tables_dir

from gavel import schemas
from gavel.plans import reports
from gavel.streaming import watches

DAY = dt.timedelta(1)
START = dt.datetime(2024, 1, 1)


def _arrive(spark, source, table, number, rows):
    os.makedirs(source, exist_ok=True)
    pq.write_table(spark.createDataFrame(rows, schemas.TABLES[table]).toArrow(), f"{source}/{table}_{number:03d}.parquet")


def _alerts(rows, days=14):
    newest, wait, out = max(row[2] for row in rows), days * DAY, set()
    for url in {row[0] for row in rows}:
        own = [(time, status) for u, status, time in rows if u == url]
        failed = [time for time, status in own if status != "loaded_url"]
        if failed and min(failed) + wait <= newest:
            until = [(time, status) for time, status in own if time <= min(failed) + wait]
            if all(status != "loaded_url" for _, status in until):
                latest = max(time for time, _ in until)
                out.add((url, min(failed), min(failed) + wait, len(until), min(s for t, s in until if t == latest)))
    return out


def test_alerts_are_raised_once_and_when_due(spark, scratch):
    draw, rows = random.Random(1), []
    for number in range(60):
        for _ in range(draw.randrange(1, 5)):
            at = START + dt.timedelta(hours=draw.randrange(60 * 24), microseconds=draw.randrange(10**6))
            rows.append((f"doc{number}", draw.choice(["loaded_url", "HTTPError", "IndexError", "ValueError"]), at))
    rows += rows[:10]
    end = max(row[2] for row in rows) + DAY
    # Due exactly with the newest row, and due just after it.
    rows += [("last", "HTTPError", end - 14 * DAY), ("next", "HTTPError", end - 14 * DAY + dt.timedelta(microseconds=1)), ("newest", "loaded_url", end)]
    rows.sort(key=lambda row: row[2] + dt.timedelta(hours=draw.randrange(24)))
    source, work, seen = f"{scratch}/source", f"{scratch}/work", 0
    for number in range(3):
        _arrive(spark, source, "url_list", number, rows[number * len(rows) // 3 : (number + 1) * len(rows) // 3])
        found = watches.failure_alerts(spark, source, work, late="2 days", files_per_trigger=1, up_to_date=number == 2)
        assert found.count() >= seen
        seen = found.count()
    assert {tuple(row) for row in found.collect()} == _alerts(rows) and seen == len(_alerts(rows))
    assert ("last" in {row["url"] for row in found.collect()}) and ("next" not in {row["url"] for row in found.collect()})
    again = watches.failure_alerts(spark, source, work, late="2 days", up_to_date=True)
    assert again.count() == seen


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_alerts_of_the_stored_ledger(spark, scale):
    ledger = [tuple(row) for row in spark.read.parquet(f"{tables_dir(scale)}/url_list.parquet").select("url", "status", "process_time").collect()]
    found = watches.stream_failure_alerts(spark, tables_dir(scale)).collect()
    assert {tuple(row) for row in found} == _alerts(ledger) and len(found) == len(_alerts(ledger))


def _matches(links, fetches, days=30):
    first = {}
    for url, time in links:
        first[url] = min(time, first.get(url, time))
    out = []
    for url, linked in first.items():
        answers = [(f, c) for u, f, c in fetches if u == url and linked <= f <= linked + days * DAY]
        out.append((url, linked, *min(answers, default=(None, None))))
    out += [(u, None, f, c) for u, f, c in fetches if u not in first or not first[u] <= f <= first[u] + days * DAY]
    return sorted(out, key=str)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_links_and_their_fetches(spark, scale):
    folder = tables_dir(scale)
    links = [(row["url"], row["fetched_at"]) for row in reports.extract_links(spark, folder).collect()]
    fetches = {(row["url"], row["fetched_at"], row["status_code"]) for row in spark.read.parquet(f"{folder}/fetches.parquet").collect()}
    found = watches.stream_link_fetches(spark, folder).collect()
    assert sorted((tuple(row) for row in found), key=str) == _matches(links, fetches)


def test_links_wait_across_restarts(spark, scratch):
    page = '<div class="abstract"><a href="/{}.pdf">x</a><a href="/both.pdf">y</a></div>'
    at = lambda day: START + day * DAY
    source, work = f"{scratch}/source", f"{scratch}/work"

    def run(number, pages, fetches, **options):
        _arrive(spark, source, "index_pages", number, [("p", at(day), page.format(name)) for name, day in pages])
        _arrive(spark, source, "fetches", number, [(name, 200, None, None, at(day)) for name, day in fetches])
        found = watches.link_fetches(spark, source, work, prefix="", late="1 day", **options)
        return {(r["url"], r["linked_at"], r["fetched_at"]) for r in found.collect()}

    assert run(0, [("a", 0), ("b", 1)], [("/early.pdf", 0)]) == set()
    later = run(1, [("a", 20)], [("/both.pdf", 30)])
    assert ("/both.pdf", at(0), at(30)) in later
    later = run(2, [("c", 60), ("early", 60)], [("/b.pdf", 61)])
    assert ("/a.pdf", at(0), None) in later  # given up without waiting for the end
    final = run(3, [("d", 61)], [("/d.pdf", 61)], ended=True)
    assert final == {
        ("/a.pdf", at(0), None), ("/b.pdf", at(1), None), ("/b.pdf", None, at(61)), ("/both.pdf", at(0), at(30)), ("/c.pdf", at(60), None),
        ("/early.pdf", at(60), None), ("/early.pdf", None, at(0)), ("/d.pdf", at(61), at(61)),
    }
