"""Product-quantised codes of vectors: one byte for each of four parts, from codebooks fitted to all rows.

Components become integers, so sums and distances are exact and the codebooks do
not depend on how rows are dealt out. Each round assigns every part to its
nearest entry and moves the entries to their parts' mean. Between rounds each
part keeps its closest entries in order, a lower bound on its distance to each of
them, and one outer bound on its distance to all others. The bounds shrink by as
far as the entries have moved. An entry whose bound lies above the distance to
the last nearest one needs no look; the others are verified in integers, and only
where the outer bound doesn't exclude the rest are all entries compared. How many
entries are kept follows from how many the round before had to verify.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm.tables import discard, read_table, stored_at

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
LEAST_KEPT, FIRST_KEPT, MOST_KEPT = 4, 12, 32
_CHUNK = 2048
_FAR = np.iinfo(np.uint16).max


def distances(points: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Exact squared distances of all points to all entries."""
    widest = max(int(np.abs(points).max(initial=0)), int(np.abs(book).max(initial=0)))
    if points.shape[1] * 4 * widest**2 < 2**53:  # every term and sum is a whole number that a double holds
        x, c = points.astype(np.float64), book.astype(np.float64)
        return ((x * x).sum(1)[:, None] - 2 * (x @ c.T) + (c * c).sum(1)).astype(np.int64)
    out = np.zeros((len(points), len(book)), np.int64)
    for at in range(points.shape[1]):
        out += (points[:, at, None] - book[:, at]) ** 2
    return out


def _floor_root(squares: np.ndarray) -> np.ndarray:
    """A whole number that is at most the square root."""
    return np.minimum(np.maximum(np.sqrt(squares.astype(np.float64)).astype(np.int64) - (squares >= 2**50), 0), _FAR)


def compare_all(points: np.ndarray, book: np.ndarray, kept: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Closest entries (the nearest first, ties to the lower index), their lower bounds with the outer one, and the least squared distance."""
    squares = distances(points, book)
    rows, kept = np.arange(len(points)), min(kept, len(book))
    nearest = squares.argmin(1)
    least = squares[rows, nearest]
    squares[rows, nearest] = -1
    if kept < len(book):
        close = np.argpartition(squares, kept, axis=1)[:, : kept + 1]
    else:
        close = np.broadcast_to(np.arange(len(book)), squares.shape)
    near = np.take_along_axis(squares, close, 1)
    order = near.argsort(1)
    close, near = np.take_along_axis(close, order, 1), np.take_along_axis(near, order, 1)
    near[:, 0] = least
    outer = _floor_root(near[:, kept]) if kept < len(book) else np.full(len(points), _FAR)
    return close[:, :kept], np.column_stack([_floor_root(near[:, :kept]), outer]), least


def compare_close(points: np.ndarray, book: np.ndarray, close: np.ndarray, bounds: np.ndarray, kept: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """As `compare_all`, but by the bounds where they decide; also the number of entries verified, or more than any kept where all were compared."""
    rows = np.arange(len(points))
    own = ((points - book[close[:, 0]]) ** 2).sum(1)
    uncertain = bounds[:, :-1] ** 2 <= own[:, None]
    uncertain[:, 0] = False
    squares = np.full(close.shape, np.iinfo(np.int64).max)
    squares[:, 0] = own
    row, nth = np.nonzero(uncertain)
    squares[row, nth] = ((points[row] - book[close[row, nth]]) ** 2).sum(1)
    least = squares.min(1)
    nearest = np.where(squares == least[:, None], close, len(book)).argmin(1)
    checked = uncertain.sum(1)
    known = squares < np.iinfo(np.int64).max
    bounds[:, :-1][known] = _floor_root(squares[known])
    # The nearest entry leads, the others follow by their bounds.
    lead = bounds[:, :-1].copy()
    lead[rows, nearest] = -1
    order = lead.argsort(1, kind="stable")
    close = np.take_along_axis(close, order, 1)
    bounds[:, :-1] = np.take_along_axis(bounds[:, :-1], order, 1)
    if kept < close.shape[1]:
        bounds = np.column_stack([bounds[:, :kept], bounds[:, kept:].min(1)])
        close = close[:, :kept]
    open_rows = np.flatnonzero(bounds[:, -1] ** 2 <= least)
    if len(open_rows):
        again = compare_all(points[open_rows], book, close.shape[1])
        close[open_rows], bounds[open_rows], least[open_rows] = again
        checked[open_rows] = MOST_KEPT + 1
    return close, bounds, least, checked


def _steps(old: np.ndarray, new: np.ndarray) -> np.ndarray:
    """How far each entry has moved, rounded up."""
    return np.ceil(np.sqrt(((new - old).astype(np.float64) ** 2).sum(-1)) * (1 + 1e-12)).astype(np.int64)


class _Round:
    """One pass over all vectors with the codebooks of a round."""

    def __init__(self, books: np.ndarray, steps: np.ndarray | None, kept: int, last: bool):
        self.books, self.steps, self.kept, self.last = books, steps, kept, last

    def part(self, at: int, points: np.ndarray, close: list[bytes] | None, bounds: list[bytes] | None):
        """Assigns one part of some vectors; the kept entries of a vector lie one part behind the other."""
        book = self.books[at]
        if self.steps is None:
            found = compare_all(points, book, self.kept)
            return *found, np.full(len(points), MOST_KEPT + 1)
        close = np.frombuffer(b"".join(close), np.uint8).reshape(len(points), PARTS, -1)[:, at].astype(np.int64)
        bounds = np.frombuffer(b"".join(bounds), np.uint16).reshape(len(points), PARTS, -1)[:, at].astype(np.int64)
        bounds[:, :-1] -= self.steps[at][close]
        if close.shape[1] < len(book):
            bounds[:, -1] -= self.steps[at].max()
        return compare_close(points, book, close, np.maximum(bounds, 0), self.kept)

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = self.books.shape[2]
        totals = np.zeros((PARTS, self.books.shape[1], width + 1), np.int64)
        verified = np.zeros(MOST_KEPT + 2, np.int64)
        kind = None
        for batch in batches:
            kind = batch.schema.field("label").type
            for start in range(0, batch.num_rows, _CHUNK):
                rows = batch.slice(start, _CHUNK)
                size = rows.num_rows
                if self.steps is None:
                    values = rows["vector"].flatten().to_numpy(zero_copy_only=False).astype(np.float64)
                    points = np.floor(values * SCALE).astype(np.int64).reshape(size, PARTS, width)
                    close = bounds = None
                else:
                    points = np.frombuffer(b"".join(rows["vector"].to_pylist()), np.int32).reshape(size, PARTS, width).astype(np.int64)
                    close, bounds = rows["close"].to_pylist(), rows["bounds"].to_pylist()
                found = [self.part(at, points[:, at], close, bounds) for at in range(PARTS)]
                if self.last:
                    codes = np.column_stack([part[0][:, 0] for part in found]).astype(np.uint8).tobytes().hex()
                    step = 2 * PARTS
                    yield pa.record_batch(
                        {
                            "vec_id": rows["vec_id"],
                            "label": rows["label"],
                            "code": pa.array([codes[i : i + step] for i in range(0, len(codes), step)], pa.string()),
                            "error": pa.array(sum(part[2] for part in found), pa.int64()),
                        }
                    )
                    continue
                for at, (nearest, _, _, checked) in enumerate(found):
                    np.add.at(totals[at], nearest[:, 0], np.column_stack([points[:, at], np.ones(size, np.int64)]))
                    verified += np.bincount(checked, minlength=MOST_KEPT + 2)
                yield self._state(
                    rows["vec_id"],
                    rows["label"],
                    [x.tobytes() for x in points.reshape(size, -1).astype(np.int32)],
                    [x.tobytes() for x in np.concatenate([part[0] for part in found], 1).astype(np.uint8)],
                    [x.tobytes() for x in np.concatenate([part[1] for part in found], 1).astype(np.uint16)],
                    [None] * size,
                )
        if kind is not None and not self.last:
            none = [None]
            yield self._state(pa.array(none, pa.int64()), pa.nulls(1, kind), none, none, none, [np.concatenate([totals.ravel(), verified])])

    @staticmethod
    def _state(ids, labels, vectors, close, bounds, sums) -> pa.RecordBatch:
        binary = {"vector": vectors, "close": close, "bounds": bounds}
        columns = {"vec_id": ids, "label": labels} | {name: pa.array(values, pa.binary()) for name, values in binary.items()}
        return pa.record_batch(columns | {"sums": pa.array(sums, pa.list_(pa.int64()))})


def _usable(vectors: DataFrame) -> tuple[DataFrame, int]:
    """vec_id, label and vector of the rows that can be coded, and the vectors' length."""
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", F.col("embedding").alias("vector"))
    rows = rows.filter(F.col("vector").isNotNull() & (F.size("vector") % PARTS == 0) & (F.size("vector") > 0))
    # Beyond this size a squared distance no longer fits a long; infinities and NaN lie beyond it too.
    largest = F.sqrt(F.lit(2.0**61) / F.size("vector")) / SCALE
    rows = rows.filter(F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < largest)))
    common = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return (rows.filter(F.size("vector") == common.length), common.length) if common else (rows, 0)


def _kept_next(verified: np.ndarray) -> int:
    """Enough entries for nine of ten parts that the bounds could decide, as many as allowed if they decided few."""
    decided = verified[:-1].cumsum()
    if decided[-1] * 2 < verified.sum():
        return FIRST_KEPT
    return int(np.clip(np.searchsorted(decided, 0.9 * decided[-1]) + 2, LEAST_KEPT, MOST_KEPT))


def fit_codes(vectors: DataFrame, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, label, code, error) of vectors(vec_id, embedding, label), and the codebooks by part, entry and position.

    Left out are rows whose vector is null, empty, of another length than most
    or not divisible into the parts, or holds a component that is null, not
    finite or so large that squared distances exceed a long. Rows with a null or
    repeated id are coded like others. With fewer rows than entries, each row
    starts an entry. Without usable rows there are no codes and no codebooks.
    """
    spark = vectors.sparkSession
    rows, length = _usable(vectors)
    label = rows.schema["label"].dataType.simpleString()
    coded = f"vec_id long, label {label}, code string, error long"
    if not length:
        return spark.createDataFrame([], coded), np.zeros((PARTS, 0, 0), np.int64)
    first = rows.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(ENTRIES).select("vector").collect()
    values = np.array([row.vector for row in first], np.float64)
    books = np.floor(values * SCALE).astype(np.int64).reshape(len(first), PARTS, -1).transpose(1, 0, 2)
    steps, kept, path = None, FIRST_KEPT, None
    for _ in range(rounds):
        state = rows.mapInArrow(_Round(books, steps, kept, last=False), f"vec_id long, label {label}, vector binary, close binary, bounds binary, sums array<long>")
        written, new_path = stored_at(state, "vector-codes")
        if path:
            discard(spark, path)
        path, rows = new_path, written.filter("sums is null").drop("sums")
        sums = written.filter("sums is not null").select(F.posexplode("sums").alias("at", "value")).groupBy("at").agg(F.sum("value").alias("value"))
        sums = np.array([row.value for row in sums.orderBy("at").collect()], np.int64)
        totals = sums[: -(MOST_KEPT + 2)].reshape(PARTS, len(first), -1)
        counts = totals[:, :, -1:]
        moved = np.where(counts > 0, totals[:, :, :-1] // np.maximum(counts, 1), books)
        books, steps, kept = moved, _steps(books, moved), _kept_next(sums[-(MOST_KEPT + 2) :])
    codes, _ = stored_at(rows.mapInArrow(_Round(books, steps, kept, last=True), coded), "vector-codes")
    if path:
        discard(spark, path)
    return codes, books


def with_label_error(codes: DataFrame) -> DataFrame:
    """`codes` with the errors of all rows of equal label added up; null labels are equal.

    Labels with a thousandth of the rows, of which there are a thousand at most,
    are looked up from a broadcast table, so that a common one isn't sent to one task.
    """
    totals, _ = stored_at(codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"), F.count("*").alias("rows")), "label-errors")
    everything = totals.agg(F.sum("rows")).first()[0] or 0
    common = F.broadcast(totals.filter(F.col("rows") * 1000 >= everything))
    same = F.col("label").eqNullSafe(F.col("of"))
    rest = codes.join(common, same, "left_anti").join(totals, same)
    return codes.join(common, same).unionByName(rest).drop("of", "rows")


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every usable embedding of `folder`, the error by label, and a digest of the codebooks."""
    codes, books = fit_codes(read_table(spark, folder, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return with_label_error(codes).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
