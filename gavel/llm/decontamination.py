"""Benchmark decontamination by pigeonhole edit matching.

Case and white space aside, a test item of m characters may appear in a
document with up to `ERROR_RATE * m` edits (k). Cut into k + 1 pieces, at least
one piece then appears unchanged, so an Aho-Corasick automaton over all pieces
finds every candidate place; Myers' bit-parallel edit distance decides. Items
under `LEAST_CHARACTERS` must appear unchanged and as whole words. Items are sent out in blocks of bounded size, each held against all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from gavel.llm.tables import free_name, read_table, stored

ERROR_RATE = 0.05
LEAST_CHARACTERS = 25
BLOCK_CHARACTERS = 4_000_000


def plain(text: str) -> str:
    """Lower case, with single spaces between words."""
    return " ".join(text.lower().split())


def nearest(item: str, text: str) -> tuple[int, int]:
    """(least edit distance of `item` to any substring of `text`, where the first such substring ends)."""
    size = len(item)
    full, top = (1 << size) - 1, 1 << (size - 1)
    places: dict[str, int] = {}
    for at, char in enumerate(item):
        places[char] = places.get(char, 0) | 1 << at
    up, down, score, best, end = full, 0, size, size, 0
    for at, char in enumerate(text, 1):
        same = places.get(char, 0)
        vertical = same | down
        level = (((same & up) + up) ^ up) | same
        rise, fall = down | (full & ~(level | up)), up & level
        score += bool(rise & top) - bool(fall & top)
        rise, fall = (rise << 1) & full, (fall << 1) & full
        up, down = fall | (full & ~(vertical | rise)), rise & vertical
        if score < best:
            best, end = score, at
    return best, end


def _one_word(a: str, b: str) -> bool:
    """True if two neighbouring characters belong to one word; scripts from U+2E80 on, mostly East Asian, put no spaces between words."""
    return a.isalnum() and b.isalnum() and max(a, b) < "\u2e80"


def stands_alone(text: str, start: int, end: int) -> bool:
    """True if text[start:end] neither begins nor ends within a word."""
    return not (start and _one_word(text[start - 1], text[start])) and not (end < len(text) and _one_word(text[end - 1], text[end]))


class Matcher:
    """Finds the items that a text contains."""

    def __init__(self, items: list[str], error_rate: float = ERROR_RATE):
        self.items = items
        self.budgets = [int(len(item) * error_rate) if len(item) >= LEAST_CHARACTERS else 0 for item in items]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for number, (item, budget) in enumerate(zip(items, self.budgets)):
            cuts = [len(item) * part // (budget + 1) for part in range(budget + 2)]
            for start, stop in zip(cuts, cuts[1:]):
                pieces.setdefault(item[start:stop], []).append((number, stop))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, places)
        if pieces:
            self.automaton.make_automaton()

    def find(self, text: str) -> dict[int, tuple[int, int]]:
        """Item number -> (least distance found, end of the match in the plain text)."""
        found: dict[int, tuple[int, int]] = {}
        if not self.items:
            return found
        tried: dict[int, int] = {}
        for last, places in self.automaton.iter(text):
            for number, stop in places:
                if found.get(number, (1, 0))[0] == 0:
                    continue
                item, budget = self.items[number], self.budgets[number]
                start = last + 1 - stop
                if len(item) < LEAST_CHARACTERS:
                    if stands_alone(text, start, last + 1):
                        found[number] = (0, last + 1)
                    continue
                if tried.get(number) == start:
                    continue
                tried[number] = start
                begin = max(0, start - budget)
                window = text[begin : start + len(item) + budget]
                at = window.find(item)
                distance, end = (0, at + len(item)) if at >= 0 else nearest(item, window)
                if distance <= budget and distance < found.get(number, (budget + 1, 0))[0]:
                    found[number] = (distance, begin + end)
        return found


def item_blocks(benchmark: DataFrame, characters: int = BLOCK_CHARACTERS) -> Iterator[list[tuple[int, str]]]:
    """(item_id, plain text) of the usable items, in blocks of about so many characters at most.

    Null ids and texts without characters take no part. Repeated rows count once.
    """
    items = benchmark.filter("item_id is not null").select("item_id", "text").filter(F.length("text") > 0).distinct()
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-total // characters)
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        kept = [(row.item_id, plain(row.text)) for row in rows]
        yield sorted((number, text) for number, text in kept if text)


def with_leaks(docs: DataFrame, items: list[tuple[int, str]], name: str, error_rate: float = ERROR_RATE) -> DataFrame:
    """`docs` with an array of (item_id, distance, match_end) for the items that each text contains."""
    sent = docs.sparkSession.sparkContext.broadcast(items)
    fields = ["item_id", "distance", "match_end"]

    @F.arrow_udf(ArrayType(StructType([StructField(field, LongType()) for field in fields])))
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = Matcher([text for _, text in sent.value], error_rate)
        ids = [number for number, _ in sent.value]
        kind = pa.list_(pa.struct([(field, pa.int64()) for field in fields]))
        for batch in batches:
            rows = []
            for value in batch:
                found = matcher.find(plain(value.as_py() or ""))
                rows.append([dict(zip(fields, (ids[number], *match))) for number, match in sorted(found.items())])
            yield pa.array(rows, kind)

    return docs.withColumn(name, find.asNondeterministic()(F.col("text")))


def contaminated(docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """One row per document row and item found in it: doc_id, item_id, distance, match_end."""
    out = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, distance long, match_end long")
    for items in item_blocks(benchmark):
        found = with_leaks(docs.select(F.col("doc_id").cast("long"), "text"), items, "leaks", error_rate)
        out = out.unionByName(found.select("doc_id", F.inline("leaks")))
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """The rows of `docs` that contain no item, with their columns unchanged."""
    columns, name = docs.columns, free_name(docs, "leaks")
    for turn, items in enumerate(item_blocks(benchmark)):
        docs = stored(docs, "decontaminated") if turn else docs
        docs = with_leaks(docs, items, name, error_rate).filter(F.size(name) == 0).select(*columns)
    return docs


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains an item of `benchmark`, and which."""
    return contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
