"""Streams that wait: links for their fetch record, failed documents for a later success.

Both keep waiting rows in checkpointed state until the watermark, which follows
the newest time seen by `late`, has passed the end of their time; then the
outcome is written once and the rows are dropped. Rows may arrive out of order by
up to `late`; later ones are ignored. Results go to a Parquet folder through
Spark's file sink, which neither loses nor repeats a row after a restart.

A work folder belongs to one watch and holds its checkpoint, its results and its
clock: a small stream of times that moves the watermark when no rows do.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from gavel import schemas
from gavel.operators.ingest import DEFAULT_PREFIX, LOADED, extract_links
from gavel.session import new_work_dir
from gavel.streaming.jobs import read_stream, run_available

END_OF_TIME = dt.datetime(2200, 1, 1, tzinfo=dt.timezone.utc)
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _tick(spark: SparkSession, work_dir: str, *times: dt.datetime) -> None:
    """Add times to the clock; without any, only make sure that there is a clock."""
    spark.createDataFrame([(time,) for time in times], "at timestamp").coalesce(1).write.mode("append").parquet(f"{work_dir}/clock")


def _timed(rows: DataFrame, time: str, work_dir: str, late: str) -> DataFrame:
    """A stream with a watermark that also follows the clock, whose rows are null but for their time.

    Give it rows that later steps don't filter: Spark moves filters before the
    watermark, and what they drop doesn't advance it.
    """
    clock = rows.sparkSession.readStream.schema("at timestamp").parquet(f"{work_dir}/clock").select(F.col("at").alias(time))
    return rows.unionByName(clock, allowMissingColumns=True).withWatermark(time, late)


def _write_found(query: Callable[[], DataFrame], work_dir: str, state_store: str | None = None) -> None:
    """Run a query over what has arrived and add its rows to the results."""
    run_available(query().writeStream.format("parquet").option("path", f"{work_dir}/found"), f"{work_dir}/checkpoint", state_store)


def link_fetches(
    spark: SparkSession,
    source_dir: str,
    work_dir: str,
    days: int = 30,
    late: str = "7 days",
    prefix: str = DEFAULT_PREFIX,
    files_per_trigger: int | None = None,
    ended: bool = False,
) -> DataFrame:
    """Links of index pages with the fetch record that followed within `days`, as both arrive.

    A link counts from the first page that holds it. Links without a fetch in
    time have null fetch columns; fetches that answer no link have a null
    `linked_at`. Rows appear once they are certain: a match at once, all others
    when their time is over. Set `ended` when no more rows will come, to write
    what still waits.
    """
    _tick(spark, work_dir)
    in_time = (F.col("fetched_at") >= F.col("linked_at")) & (F.col("fetched_at") <= F.col("linked_at") + F.expr(f"INTERVAL {days * 24} HOURS"))

    def found() -> DataFrame:
        pages = read_stream(spark, source_dir, "index_pages", files_per_trigger)
        links = extract_links(pages, prefix).select(F.col("url").alias("link"), F.col("fetched_at").alias("linked_at"))
        fetches = read_stream(spark, source_dir, "fetches", files_per_trigger).select("url", "fetched_at", "status_code")
        links, fetches = _timed(links, "linked_at", work_dir, late), _timed(fetches, "fetched_at", work_dir, late)
        both = links.join(fetches, (F.col("link") == F.col("url")) & in_time, "full_outer")
        return both.select(F.coalesce("link", "url").alias("url"), "linked_at", "fetched_at", "status_code").filter(F.col("url").isNotNull())

    _write_found(found, work_dir)
    if ended:
        _tick(spark, work_dir, END_OF_TIME)
        _write_found(found, work_dir)
    return _first_links(spark.read.schema(found().schema).parquet(f"{work_dir}/found"))


def _first_links(found: DataFrame) -> DataFrame:
    """Of a link seen on several pages, only the first sighting counts."""
    columns = ["url", "linked_at", "fetched_at", "status_code"]
    answer = F.struct(F.col("fetched_at").isNull().alias("none"), "fetched_at", "status_code")
    links = found.filter(F.col("linked_at").isNotNull()).groupBy("url").agg(F.min(F.struct("linked_at", answer.alias("answer"))).alias("first"))
    links = links.select("url", "first.linked_at", "first.answer.fetched_at", "first.answer.status_code")
    sightings = found.filter(F.col("fetched_at").isNotNull()).groupBy("url", "fetched_at", "status_code").agg(F.min("linked_at").alias("seen"))
    first = links.select("url", F.col("linked_at").alias("first"))
    unasked = sightings.join(first, "url", "left").filter(F.col("seen").isNull() | (F.col("seen") > F.col("first")))
    return links.unionByName(unasked.select("url", F.lit(None).cast("timestamp").alias("linked_at"), "fetched_at", "status_code")).select(*columns)


class FailureWatch(StatefulProcessor):
    """Per document: its rows until an alert is due, then only the fact that it is settled.

    The alert is due a set time after the earliest failure. A timer fires when
    the watermark reaches that moment, whether or not the document has new rows.
    """

    def __init__(self, wait_micros: int):
        self.wait_micros = wait_micros

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.rows = handle.getListState("rows", "at long, status string")
        self.settled = handle.getValueState("settled", "settled boolean")

    def _due(self) -> int | None:
        failures = [at for at, status in self.rows.get() if status != LOADED]
        return min(failures) + self.wait_micros if failures else None

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        if key[0] is not None and not self.settled.exists():
            self.rows.appendList([(row.at, row.status) for row in rows])
            for timer in list(self.handle.listTimers()):
                self.handle.deleteTimer(timer)
            due = self._due()
            if due is not None:
                self.handle.registerTimer(due // 1000)
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        due = self._due()
        rows = sorted((-at, status) for at, status in self.rows.get() if at <= due)
        self.rows.clear()
        self.settled.update((True,))
        if all(status != LOADED for _, status in rows):
            yield Row(url=key[0], first_failure=due - self.wait_micros, alert_time=due, failures=len(rows), last_status=rows[0][1])

    def close(self) -> None:
        pass


def failure_alerts(
    spark: SparkSession,
    source_dir: str,
    work_dir: str,
    days: int = 14,
    late: str = "7 days",
    files_per_trigger: int | None = None,
    up_to_date: bool = False,
) -> DataFrame:
    """One alert for each document that isn't loaded within `days` of its first failure, as ledger rows arrive.

    Alerts follow the newest row by `late`, since older rows may still come. Set
    `up_to_date` when all rows up to the newest one are there, to raise those
    due by then. No document gets a second alert.
    """
    _tick(spark, work_dir)
    schema = "url string, first_failure long, alert_time long, failures long, last_status string"

    def alerts() -> DataFrame:
        ledger = _timed(read_stream(spark, source_dir, "url_list", files_per_trigger), "process_time", work_dir, late)
        rows = ledger.select("url", "status", "process_time", F.unix_micros("process_time").alias("at"))
        found = rows.groupBy("url").transformWithState(FailureWatch(days * 86_400_000_000), schema, "append", "eventTime")
        return found.withColumns({name: F.timestamp_micros(name) for name in ("first_failure", "alert_time")})

    _write_found(alerts, work_dir, ROCKS_DB)
    found = spark.read.schema(alerts().schema).parquet(f"{work_dir}/found")
    if not up_to_date:
        return found
    ledger = spark.read.schema(schemas.TABLES["url_list"]).option("pathGlobFilter", "url_list*.parquet").parquet(source_dir)
    newest, tick = ledger.agg(F.max("process_time"), F.max("process_time") + F.expr(f"INTERVAL {late}")).first()
    if newest is None:
        return found
    _tick(spark, work_dir, tick)
    _write_found(alerts, work_dir, ROCKS_DB)
    # Timers count milliseconds, so an alert can be written a fraction of one too early.
    return spark.read.schema(found.schema).parquet(f"{work_dir}/found").filter(F.col("alert_time") <= F.lit(newest))


def stream_link_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All links and fetch records of `tables_dir`, matched as streams that have ended."""
    return link_fetches(spark, tables_dir, new_work_dir(spark, "link-fetches"), ended=True)


def stream_failure_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts for the documents in `tables_dir` that stayed unloaded, from its ledger read as a stream."""
    return failure_alerts(spark, tables_dir, new_work_dir(spark, "failure-alerts"), up_to_date=True)
