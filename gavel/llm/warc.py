"""Web archives and their capture index.

Pages become gzip-compressed WARC records, one archive per task; a payload seen
before becomes a revisit record without a body. Reading an archive yields its
captures as a run sorted by URL key and time. The runs are dealt out by key range
and each range's runs are merged with a loser tree, which gives capture
histories in one global order.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm.tables import read_table, stored
from gavel.llm.token_files import open_storage
from gavel.llm.url_filter import host_and_path
from gavel.session import new_work_dir

LEAST_REVISITED = 100
CAPTURES_PER_RANGE = 500_000
CAPTURED_AT = "2026-01-01T00:00:00Z"

_CAPTURE = (
    "page_id long, url string, url_key string, captured_at string, payload_bytes long, payload_digest string, "
    "record_type string, refers_to long, archive string, offset long"
)
_FIELDS = [part.split() for part in _CAPTURE.split(", ")]
_SCHEMA = pa.schema([(name, pa.int64() if kind == "long" else pa.string()) for name, kind in _FIELDS])


def url_key() -> Column:
    """Sort key that keeps a site's pages together: host labels from the right, then the rest of the URL."""
    host, path = host_and_path("url")
    labels = F.array_join(F.reverse(F.split(host, "[.]")), ",")
    return F.concat(labels, F.lit(")"), path, F.regexp_extract(F.coalesce("url", F.lit("")), "([?][^#]*)", 1))


def mark_revisits(pages: DataFrame) -> DataFrame:
    """Adds payload digest and size, and `refers_to` for pages whose payload an earlier page has.

    Payloads under `LEAST_REVISITED` bytes are always stored. Rows that repeat
    the first page's id are stored like it.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    size = F.octet_length(payload).cast("long")
    pages = pages.select(
        F.col("page_id").cast("long"), "url", "html", url_key().alias("url_key"), F.sha2(payload, 256).alias("payload_digest"), size.alias("payload_bytes")
    )
    firsts = pages.filter(F.col("payload_bytes") >= LEAST_REVISITED).groupBy("payload_digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    firsts = stored(firsts.filter("n > 1 and first is not null").drop("n"), "first-captures")
    again = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    return pages.join(firsts, "payload_digest", "left").withColumn("refers_to", again).drop("first")


def _record(row: dict, captured_at: str) -> bytes:
    """One WARC record; the payload's size and digest are kept in revisits too."""
    revisit = row["refers_to"] is not None
    body = b"" if revisit else (row["html"] or "").encode()
    lines = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:uuid:{uuid.uuid4()}>", f"WARC-Date: {captured_at}",
        f"WARC-Target-URI: {re.sub('[\r\n]', ' ', row['url'])}" if row["url"] is not None else "",
        f"X-Page-ID: {row['page_id']}" if row["page_id"] is not None else "",
        f"X-URL-Key: {re.sub('[\r\n]', ' ', row['url_key'])}", f"X-Payload-Length: {row['payload_bytes']}", f"WARC-Payload-Digest: sha256:{row['payload_digest']}",
        f"X-Refers-To-Page-ID: {row['refers_to']}" if revisit else "",
        "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else "",
        "Content-Type: text/html; charset=utf-8", f"Content-Length: {len(body)}",
    ]
    return "\r\n".join(line for line in lines if line).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, captured_at: str = CAPTURED_AT) -> DataFrame:
    """Writes one archive per task and returns their names.

    Names are new in every attempt, and only those of finished tasks are
    returned, so a task that runs twice does no harm.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, root = open_storage(folder)
        storage.create_dir(root)
        name, stream = f"pages-{uuid.uuid4().hex}.warc.gz", None
        for batch in batches:
            for at in range(len(batch)):
                stream = stream or storage.open_output_stream(f"{root}/{name}", compression=None)
                packer = zlib.compressobj(3, wbits=31)
                stream.write(packer.compress(_record(batch.slice(at, 1).to_pylist()[0], captured_at)) + packer.flush())
        if stream:
            stream.close()
            yield pa.RecordBatch.from_pydict({"archive": [name]})

    ordered = mark_revisits(pages).sortWithinPartitions("url_key", "page_id")
    return stored(ordered.mapInArrow(write, "archive string"), "archives")


def records(chunks: Iterator[bytes]) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """(offset, headers, body) of the records of one archive, each a gzip member of its own."""
    offset, left = 0, b""
    unpacker, parts, used = zlib.decompressobj(wbits=31), [], 0
    for chunk in chunks:
        left = chunk
        while left:
            parts.append(unpacker.decompress(left))
            used += len(left) - len(unpacker.unused_data)
            left = unpacker.unused_data
            if unpacker.eof:
                head, _, rest = b"".join(parts).partition(b"\r\n\r\n")
                headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                yield offset, headers, rest[: int(headers["Content-Length"])]
                offset, parts, used = offset + used, [], 0
                unpacker = zlib.decompressobj(wbits=31)


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """The captures of all archives, each archive's in its own order; stored payloads are held against their digests."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, root = open_storage(folder)
        for name in (name for batch in batches for name in batch["archive"].to_pylist()):
            rows = []
            with storage.open_input_stream(f"{root}/{name}", compression=None) as stream:
                for offset, headers, body in records(iter(lambda: stream.read(1 << 20), b"")):
                    digest, kind = headers["WARC-Payload-Digest"].removeprefix("sha256:"), headers["WARC-Type"]
                    if kind == "response" and hashlib.sha256(body).hexdigest() != digest:
                        raise ValueError(f"{name} is damaged at byte {offset}")
                    number = lambda key: int(headers[key]) if key in headers else None
                    values = [
                        number("X-Page-ID"), headers.get("WARC-Target-URI"), headers["X-URL-Key"], headers["WARC-Date"],
                        number("X-Payload-Length"), digest, kind, number("X-Refers-To-Page-ID"), name, offset,
                    ]
                    rows.append(dict(zip(_SCHEMA.names, values)))
                    if len(rows) == 5000:
                        yield pa.RecordBatch.from_pylist(rows, _SCHEMA)
                        rows = []
            yield pa.RecordBatch.from_pylist(rows, _SCHEMA)

    return archives.repartition(max(1, archives.count())).mapInArrow(read, _CAPTURE)


def merge_runs(runs: Sequence[Sequence[tuple]]) -> Iterator[tuple[int, int]]:
    """(run, position) of all items in ascending order, by a loser tree.

    Each inner node keeps the loser of its match and passes the winner up, so
    the next item costs one match per level. Equal items come in run order.
    """
    k = len(runs)
    at = [0] * k

    def before(a: int, b: int) -> bool:
        if b < 0 or at[b] >= len(runs[b]):
            return a >= 0 and (b < 0 or at[a] < len(runs[a]) or a < b)
        return a >= 0 and at[a] < len(runs[a]) and (runs[a][at[a]], a) < (runs[b][at[b]], b)

    losers = [-1] * max(k, 1)
    winners = [-1] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if before(a, b) else (b, a)
    best = winners[1] if k else -1
    while best >= 0 and at[best] < len(runs[best]):
        yield best, at[best]
        at[best] += 1
        node = (best + k) // 2
        while node:
            if before(losers[node], best):
                losers[node], best = best, losers[node]
            node //= 2


def merge_captures(captures: DataFrame, per_range: int = CAPTURES_PER_RANGE) -> DataFrame:
    """All captures ordered by URL key, time and page, with their place: `range_no`, then `range_at`.

    Ranges are cut by all three, so a URL with very many captures spans several.
    """
    keys = ["url_key", "captured_at", "page_id"]

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(batches)
        if not parts:
            return
        table = pa.Table.from_batches(parts)
        table = table.sort_by([("archive", "ascending"), ("offset", "ascending")])
        names = table["archive"].to_pandas().to_numpy()
        cuts = np.append(np.flatnonzero(np.append(True, names[1:] != names[:-1])), len(names))
        known = table["page_id"].is_valid().to_pylist()
        items = list(zip(table["url_key"].to_pylist(), table["captured_at"].to_pylist(), known, table["page_id"].fill_null(0).to_pylist()))
        order = [int(cuts[run]) + place for run, place in merge_runs([items[a:b] for a, b in zip(cuts, cuts[1:])])]
        merged = table.take(pa.array(order)).append_column("range_at", pa.array(range(len(order)), pa.int64()))
        yield from merged.to_batches(max_chunksize=10_000)

    ranges = captures.count() // per_range + 1
    dealt = captures.repartitionByRange(max(ranges, int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))), *keys)
    return dealt.mapInArrow(merge, _CAPTURE + ", range_at long").withColumn("range_no", F.spark_partition_id())


def page_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Archives every page of `folder` and returns the merged capture index read back from the archives."""
    target = new_work_dir(spark, "warc")
    captures = stored(read_archives(write_archives(read_table(spark, folder, "pages"), target), target), "captures")
    first = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    merged = merge_captures(captures)
    return merged.select(*first, *[name for name in merged.columns if name not in first])
