"""Documents linked by the Jaccard similarity of their word shingles, found by a blocked sparse matrix product.

Documents are the rows and shingles the columns of an incidence matrix. Equal
sets share one row. The matrix is dealt out in column blocks, one to a task, which tell
the shingles that several rows hold, and comes back in row blocks of those alone.
Two sets can only be similar enough if they share most of either, so rows whose
shared columns fall below that bound leave at once, and with them nearly all
documents. Overlaps are then accumulated for pairs that meet in the rarest of
their columns, again below a size-derived bound.

A column never yields all its pairs: its rows are held against one of them, and
only rows that are still unconnected go on to the next turn. Links between rows
that are already connected cannot change the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from gavel.llm.components import connected
from gavel.llm.shingles import mix, shingle_sets, text_slices
from gavel.llm.tables import free_name, read_table, stored

WIDTH = 5
PERCENT = 75
SHINGLES_PER_BLOCK = 4_000_000
PAIRS_PER_ENTRY = 500
SKETCH_WORDS = 8
PROFILE = ["size", "shared", *(f"bits{i}" for i in range(SKETCH_WORDS))]
_BUFFERED = 700_000
_KEY_BYTES = 6
_CELL = "block int, rows binary, totals binary, sizes binary, columns binary"
_CELL_NAMES = ["block", "rows", "totals", "sizes", "columns"]


def _packed(keys: np.ndarray) -> bytes:
    """48-bit keys in six bytes each."""
    return np.ascontiguousarray(keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_KEY_BYTES]).tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // _KEY_BYTES, 8), np.uint8)
    out[:, :_KEY_BYTES] = np.frombuffer(data, np.uint8).reshape(-1, _KEY_BYTES)
    return out.view("<u8").ravel()


def _parities(columns: np.ndarray) -> np.ndarray:
    """A bit sketch: each column flips one bit."""
    places = np.bincount((mix(columns) % np.uint64(64 * SKETCH_WORDS)).astype(np.int64), minlength=64 * SKETCH_WORDS)
    return np.packbits((places & 1).astype(np.uint8), bitorder="little").view(np.int64)


def _row_keys(hashes: np.ndarray, owner: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """(64-bit key, size) of each document's shingle set; equal sets have equal keys."""
    sizes = np.bincount(owner, minlength=count)
    sums = np.zeros(count, np.uint64)
    held = np.flatnonzero(sizes)
    if len(held):
        starts = np.cumsum(sizes[held]) - sizes[held]
        sums[held] = np.add.reduceat(mix(hashes + np.uint64(0x5E7)), starts)
    return mix(sums + sizes.astype(np.uint64)), sizes


def shingle_rows(docs: DataFrame) -> DataFrame:
    """n_shingles and row of every document row, after its columns other than the text."""
    held = docs.drop("text")

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, raw, offsets in text_slices(batch["text"]):
                keys, sizes = _row_keys(*shingle_sets(raw, offsets, WIDTH), len(offsets) - 1)
                others = [batch[name].slice(first, len(keys)) for name in names]
                yield pa.RecordBatch.from_arrays([*others, pa.array(sizes), pa.array(keys.view(np.int64))], [*names, "n_shingles", "row"])

    names = held.columns
    return docs.select(*names, "text").mapInArrow(summarise, StructType([*held.schema, StructField("n_shingles", LongType()), StructField("row", LongType())]))


def _cells(block: np.ndarray, row: np.ndarray, total: np.ndarray, column: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Packs entries into one record per block, listing each row of a block once."""
    order = np.lexsort((row, block))
    block, row, total, column = block[order], row[order], total[order], column[order]
    cuts = np.append(np.flatnonzero(np.append(True, np.diff(block) != 0)) if len(block) else [], len(block)).astype(int)
    records: list[list] = [[], [], [], [], []]
    for a, b in zip(cuts, cuts[1:]):
        heads = np.flatnonzero(np.append(True, row[a + 1 : b] != row[a : b - 1]))
        sizes = np.diff(np.append(heads, b - a))
        parts = (row[a:b][heads].tobytes(), total[a:b][heads].astype("<u4").tobytes(), sizes.astype("<u4").tobytes(), _packed(column[a:b]))
        for values, value in zip(records, (int(block[a]), *parts)):
            values.append(value)
    yield pa.RecordBatch.from_arrays([pa.array(records[0], pa.int32()), *(pa.array(v, pa.binary()) for v in records[1:])], _CELL_NAMES)


def _entries(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(row, total, column) of received cells, about `most` entries at a time."""
    parts, held = [], 0
    for batch in batches:
        for record in batch.to_pylist():
            sizes = np.frombuffer(record["sizes"], "<u4")
            rows = np.repeat(np.frombuffer(record["rows"], np.uint64), sizes)
            parts.append((rows, np.repeat(np.frombuffer(record["totals"], "<u4"), sizes), _unpacked(record["columns"])))
            held += len(rows)
            if held >= most:
                yield tuple(np.concatenate(x) for x in zip(*parts))
                parts, held = [], 0
    if parts:
        yield tuple(np.concatenate(x) for x in zip(*parts))
    parts.clear()
    pa.default_memory_pool().release_unused()


def _column_blocks(docs: DataFrame, blocks: int) -> DataFrame:
    """The incidence matrix in cells of one column block each; a task sends a set that it meets again only once."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        parts, held = [], 0

        def send() -> Iterator[pa.RecordBatch]:
            row, total, column = (np.concatenate(x) for x in zip(*parts))
            return _cells((column % np.uint64(blocks)).astype(np.int32), row, total, column)

        for batch in batches:
            for _, raw, offsets in text_slices(batch["text"]):
                hashes, owner = shingle_sets(raw, offsets, WIDTH)
                keys, sizes = _row_keys(hashes, owner, len(offsets) - 1)
                fresh = np.zeros(len(keys), bool)
                for at, key in enumerate(keys.tolist()):
                    if key not in seen:
                        seen.add(key)
                        fresh[at] = True
                mine = fresh[owner]
                parts.append((keys[owner[mine]], sizes[owner[mine]], hashes[mine] >> np.uint64(16)))
                held += len(parts[-1][0])
                if held >= _BUFFERED:
                    yield from send()
                    parts, held = [], 0
        if held:
            yield from send()

    return docs.select("text").mapInArrow(deal, _CELL)


def _shared_columns(cells: DataFrame, blocks: int) -> DataFrame:
    """Entries in columns that at least two rows hold, in cells of one row block each.

    A column is known from its first row on, so only distinct columns take
    memory, however many rows hold one of them.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.empty(0, np.uint64)
        first_row, first_total, alone = np.empty(0, np.uint64), np.empty(0, np.uint32), np.empty(0, bool)
        for row, total, column in _entries(batches, _BUFFERED):
            order = np.lexsort((row, column))
            row, total, column = row[order], total[order], column[order]
            fresh = np.append(True, (column[1:] != column[:-1]) | (row[1:] != row[:-1]))
            row, total, column = row[fresh], total[fresh], column[fresh]
            here, start, counts = np.unique(column, return_index=True, return_counts=True)
            at = np.minimum(np.searchsorted(known, here), max(len(known) - 1, 0))
            old = known[at] == here if len(known) else np.zeros(len(here), bool)
            other = np.zeros(len(here), bool)
            other[old] = ~alone[at[old]] | (first_row[at[old]] != row[start[old]])
            shared = (counts > 1) | other
            mine = np.repeat(shared, counts)
            late = at[old & shared]
            late = late[alone[late]]
            alone[late] = False
            row_out = np.concatenate([row[mine], first_row[late]])
            total_out = np.concatenate([total[mine], first_total[late]])
            yield from _cells((row_out % np.uint64(blocks)).astype(np.int32), row_out, total_out, np.concatenate([column[mine], known[late]]))
            new = ~old
            known = np.concatenate([known, here[new]])
            order = np.argsort(known, kind="stable")
            known = known[order]
            first_row = np.concatenate([first_row, row[start[new]]])[order]
            first_total = np.concatenate([first_total, total[start[new]]])[order]
            alone = np.concatenate([alone, ~shared[new]])[order]

    return cells.repartitionById(blocks, "block").mapInArrow(compare, _CELL)


def _candidate_rows(cells: DataFrame, blocks: int) -> DataFrame:
    """(row, profile, columns) of the rows that share at least `PERCENT` of their columns."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(_entries(batches, _BUFFERED))
        if not parts:
            return
        row, total, column = (np.concatenate(x) for x in zip(*parts))
        order = np.lexsort((column, row))
        row, total, column = row[order], total[order], column[order]
        fresh = np.append(True, (column[1:] != column[:-1]) | (row[1:] != row[:-1]))
        row, total, column = row[fresh], total[fresh], column[fresh]
        rows, start, counts = np.unique(row, return_index=True, return_counts=True)
        kept = np.flatnonzero(100 * counts >= PERCENT * total[start].astype(np.int64))
        for some in np.array_split(kept, len(kept) // 1000 + 1):
            mine = [column[start[at] : start[at] + counts[at]] for at in some]
            bits = np.array([_parities(columns) for columns in mine], np.int64).reshape(-1, SKETCH_WORDS)
            numbers = [total[start[some]].astype(np.int64), counts[some], *bits.T]
            profile = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in numbers], PROFILE)
            rows_out = pa.array(rows[some].view(np.int64))
            yield pa.RecordBatch.from_arrays([rows_out, profile, pa.array([_packed(x) for x in mine], pa.binary())], ["row", "profile", "columns"])

    profile = ", ".join(f"{name}: long" for name in PROFILE)
    return cells.repartitionById(blocks, "block").mapInArrow(gather, f"row long, profile struct<{profile}>, columns binary")


@F.arrow_udf(ArrayType(LongType()))
def _column_list(data: pa.Array) -> pa.Array:
    return pa.array([_unpacked(value.as_py()).view(np.int64) for value in data], pa.list_(pa.int64()))


@F.arrow_udf(LongType())
def _overlap(a: pa.Array, b: pa.Array) -> pa.Array:
    pairs = ((_unpacked(x.as_py()), _unpacked(y.as_py())) for x, y in zip(a, b))
    return pa.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in pairs], pa.int64())


def _possible(a: str, b: str) -> Column:
    """Whether two sets with these profiles can be similar enough.

    Their sizes bound the overlap that they need, and so the columns that only
    one of them may have. Each such column flips one bit of the sketches, which
    therefore cannot differ in more bits than that.
    """
    of = lambda side, name: F.col(f"{side}.{name}")
    sizes = of(a, "size") + of(b, "size")
    needed = F.ceil(sizes * PERCENT / (100 + PERCENT))
    differing = reduce(Column.__add__, (F.bit_count(of(a, name).bitwiseXOR(of(b, name))) for name in PROFILE[2:]))
    return (100 * F.least(of(a, "size"), of(b, "size")) >= PERCENT * F.greatest(of(a, "size"), of(b, "size"))) & (
        differing <= of(a, "shared") + of(b, "shared") - 2 * needed
    )


def _rare_columns(rows: DataFrame) -> DataFrame:
    """(column, held, row, leads): the rarest columns of each row, enough that two similar rows meet in one.

    Similar rows miss at most `size - PERCENT %` of each other's columns, so they
    meet within one more than that. Columns of a single row count among them
    but cannot be met in. The smaller of two similar rows shares even more of
    itself, so it has a common column among fewer; in those it `leads`. A passage
    that many rows share without being similar is led by none of them.
    """
    entries = rows.select("row", F.col("profile.size").alias("size"), F.explode(_column_list("columns")).alias("column"))
    common = entries.groupBy("column").agg(F.count("*").alias("held")).filter("held > 1")
    order = Window.partitionBy("row").orderBy("held", "column")
    ranked = entries.join(common, "column").withColumns({"rank": F.row_number().over(order), "shared": F.count("*").over(Window.partitionBy("row"))})
    within = lambda needed: F.col("rank") <= F.col("shared") - F.ceil(needed) + 1
    leads = within(F.col("size") * 2 * PERCENT / (100 + PERCENT))
    return ranked.filter(within(F.col("size") * PERCENT / 100)).select("column", "held", "row", leads.alias("leads"))


def _similar(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """Those of pairs(a, b, ...) whose overlap reaches the bound for their sizes."""
    left = rows.select(F.col("row").alias("a"), F.col("profile.size").alias("size_a"), F.col("columns").alias("columns_a"))
    right = rows.select(F.col("row").alias("b"), F.col("profile.size").alias("size_b"), F.col("columns").alias("columns_b"))
    both = pairs.join(left, "a").join(right, "b").withColumn("common", _overlap.asNondeterministic()("columns_a", "columns_b"))
    return both.filter(F.expr(f"100 * common >= {PERCENT} * (size_a + size_b - common)")).select(*pairs.columns)


def _distinct_columns(entries: DataFrame) -> DataFrame:
    """One column for each set of rows that meet in some column: the rarest, which any row leads that leads one of them."""
    sets = entries.groupBy("column", "held").agg(
        F.count("*").alias("n"),
        F.bit_xor(F.xxhash64("row")).alias("x"),
        F.bit_xor(F.xxhash64(F.lit(1), "row")).alias("y"),
        F.max("leads").alias("led"),
    )
    rarest = F.min_by("column", F.struct("held", "column")).alias("column")
    return entries.join(sets.filter("n > 1 and led").groupBy("n", "x", "y").agg(rarest).select("column"), "column", "left_semi").drop("held")


def _first(a: str, b: str) -> Column:
    """Whether row `a` is the smaller of two rows."""
    order = lambda side: F.struct(F.col(f"{side}profile.size"), F.col(f"{side}row"))
    return order(a) < order(b)


def _open_columns(entries: DataFrame) -> DataFrame:
    """Entries of the columns whose rows are not all connected, with the column's largest group and its pairs across groups.

    A column without a pair across groups that one of its rows leads is done.
    """
    parts = entries.groupBy("column", "group").agg(F.count("*").alias("n"), F.count_if(~F.col("leads")).alias("led"))
    pairs = lambda n: (F.sum(n) * F.sum(n) - F.sum(F.col(n) * F.col(n))) / 2
    columns = parts.groupBy("column").agg(F.max_by("group", F.struct("n", "group")).alias("largest"), pairs("n").alias("across"), pairs("led").alias("unled"))
    return entries.join(columns.filter("across > unled").drop("unled"), "column")


def linked_rows(rows: DataFrame) -> DataFrame:
    """(node, component) of the rows linked with another one.

    In each turn every column holds its rows against one that leads it, which
    then leaves it. A pair counts only in columns that its smaller row leads. Once
    comparing all unconnected rows of every column is cheap, that ends the search;
    each pair is then taken from the first column that it counts in.
    """
    entries = _distinct_columns(stored(_rare_columns(rows), "rare-columns")).join(rows.select("row", "profile"), "row")
    entries = stored(entries.withColumn("group", F.col("row")), "rare-columns")
    few, turn = PAIRS_PER_ENTRY * entries.count(), 0
    links = rows.sparkSession.createDataFrame([], "a long, b long")
    while True:
        turn += 1
        order = F.xxhash64(F.lit(turn), "row")
        firsts = entries.filter("leads").groupBy("column").agg(F.min_by(F.struct("row", "profile", "group"), order).alias("first"))
        seated = entries.select("column", "row", "leads", "profile", "group").join(firsts, "column").filter(F.col("row") != F.col("first.row"))
        pairs = seated.filter((F.col("group") != F.col("first.group")) & (F.col("leads") | _first("first.", "")))
        pairs = pairs.filter(_possible("profile", "first.profile"))
        pairs = pairs.select(F.least("row", "first.row").alias("a"), F.greatest("row", "first.row").alias("b"))
        links = stored(links.union(_similar(pairs.distinct(), rows)), "links")
        groups = connected(links)
        rest = seated.drop("first", "group").join(groups.withColumnRenamed("node", "row"), "row", "left")
        rest = rest.select("column", "row", "leads", "profile", F.coalesce("component", "row").alias("group"))
        entries = stored(_open_columns(rest), "rare-columns")
        across = entries.select("column", "across").distinct().agg(F.sum("across")).first()[0] or 0
        if across == 0:
            return groups
        if across <= few:
            break
    met = entries.groupBy("row").agg(F.collect_set("column").alias("met"), F.collect_set(F.when(F.col("leads"), F.col("column"))).alias("led"))
    entries = stored(entries.join(met, "row"), "rare-columns")
    other = entries.select(F.struct("column", "row", "profile", "group", "met", "led").alias("other"))
    counted = F.when(_first("", "other."), F.array_intersect("led", "other.met")).otherwise(F.array_intersect("met", "other.led"))
    pairs = entries.filter(F.col("group") != F.col("largest")).join(
        other,
        (F.col("column") == F.col("other.column")) & (F.col("group") != F.col("other.group")) & _possible("profile", "other.profile")
        & ((F.col("other.group") == F.col("largest")) | (F.col("row") < F.col("other.row")))
        & (F.array_min(counted) == F.col("column")),
    )
    pairs = pairs.select(F.col("row").alias("a"), F.col("other.row").alias("b"), F.col("other.group").alias("into"))
    # One link into a group that is connected already is as good as many.
    last = _similar(pairs.distinct(), rows).groupBy("a", "into").agg(F.min("b").alias("b"))
    return connected(links.union(last.select("a", "b")))


def _grouped(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The shingle rows of all documents, and those with words again with the `key` of their component."""
    spark = docs.sparkSession
    members = stored(shingle_rows(docs), "shingle-rows")
    total = members.agg(F.sum("n_shingles")).first()[0] or 0
    blocks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // SHINGLES_PER_BLOCK + 1)
    rows = stored(_candidate_rows(_shared_columns(_column_blocks(docs, blocks), blocks), blocks), "candidate-rows")
    groups = linked_rows(rows).withColumnRenamed("node", "row")
    return members, members.filter("n_shingles > 0").join(groups, "row", "left").withColumn("key", F.coalesce("component", "row"))


def link_documents(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of every document row.

    Two documents are linked when their sets of 5-word shingles have a Jaccard
    similarity of 0.75 or more; a component is named by its smallest `doc_id`. A
    text of fewer words is one shingle. Documents without words, null texts
    among them, are linked with nothing. Sets are compared by 48-bit hashes of
    their shingles and told apart by 64-bit ones.
    """
    members, grouped = _grouped(docs.select(F.col("doc_id").cast("long"), "text"))
    names = grouped.groupBy("key").agg(F.min("doc_id").alias("component_id"))
    named = grouped.join(names, "key").select("doc_id", "n_shingles", "component_id")
    empty = members.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return named.union(empty)


def drop_similar(docs: DataFrame) -> DataFrame:
    """`docs` with one row of each component, one with the smallest `doc_id`; columns stay.

    Rows are told apart by id and text, so texts that share an id are judged
    one by one, and of rows that repeat both, one stays. A row without an id
    stays only if its component has no id. Rows without words all stay.
    """
    columns, name = docs.columns, free_name(docs, "copy_")
    label = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text"))
    _, grouped = _grouped(docs.select(label.alias("label"), "text"))
    copies = grouped.groupBy("key", "label").agg(F.count("*").alias("n"))
    firsts = copies.groupBy("key").agg(F.min("label").alias("first"))
    copies = copies.join(firsts, "key").withColumn("gone", F.col("label") != F.col("first")).filter("gone or n > 1")
    copies = stored(copies.select(F.xxhash64("label").alias(name), "gone"), "similar-documents")
    docs = docs.withColumn(name, F.xxhash64(label))
    left = docs.join(copies.select(name), name, "left_anti")
    again = copies.filter("not gone").select(name)
    if not again.isEmpty():
        left = left.union(docs.join(again, name, "left_semi").dropDuplicates([name]))
    return left.select(*columns)


def document_links(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of the documents in `folder`, one row per document row."""
    return link_documents(read_table(spark, folder, "documents"))
