"""Quality rules learned as a decision list over text statistics.

Sequential covering on labelled documents: each rule grows as a conjunction of
thresholds with the best information gain, is pruned back on documents set
aside for that, and is kept only if almost everything it covers there is bad.
The rules become one ordered Spark conditional, so applying them needs no model.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from gavel.llm.tables import free_name, read_table

LABELLED_DOCUMENTS = 20_000
LEAST_PRECISION = 0.98
LEAST_COVERED = 5
MOST_CONDITIONS = 4

BASE = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MORE = ["n_capitals", "n_bars", "n_marks", "n_distinct_words", "n_lines", "n_lone_symbols"]
STATISTICS = BASE + MORE
_SYMBOLS, _CAPITALS = b"#*$%&|<>", bytes(range(65, 91))

# Each feature is a ratio of two statistics, so that thresholds mean the same for any length.
FEATURES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeats_per_word": ("n_repeat_words", "n_words"),
    "dup_lines_per_line": ("n_dup_lines", "n_lines"),
    "capitals_per_char": ("n_capitals", "word_chars"),
    "bars_per_word": ("n_bars", "n_words"),
    "marks_per_word": ("n_marks", "n_words"),
    "distinct_per_word": ("n_distinct_words", "n_words"),
    "chars_per_word": ("word_chars", "n_words"),
    "lone_symbols_per_word": ("n_lone_symbols", "n_words"),
}


def count_text(text: bytes) -> tuple[int, ...]:
    """The `STATISTICS` of one UTF-8 text; words are runs of anything but ASCII white space."""
    words = text.split()
    n = len(words)
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        seen, last = Counter(windows), -1
        for at, window in enumerate(windows):
            if seen[window] > 1:
                repeated += at + 3 - max(at, last)
                last = at + 3
    lines = [line for line in text.split(b"\n") if line.strip()]
    inside = b"".join(words)
    return (
        n,
        len(inside.decode("utf-8", "replace")),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
        len(text) - len(text.translate(None, _CAPITALS)),
        text.count(b"|"),
        text.count(b"!") + text.count(b"?"),
        len(set(words)),
        len(lines),
        sum(not word.strip(b"#*$%&|<>-_=+~.") for word in set(words)),
    )


@F.arrow_udf(StructType([StructField(name, LongType()) for name in STATISTICS]))
def _statistics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        rows = [count_text((value.as_py() or "").encode()) for value in batch]
        columns = np.array(rows, dtype=np.int64).reshape(-1, len(STATISTICS)).T
        yield pa.StructArray.from_arrays([pa.array(column) for column in columns], STATISTICS)


def with_statistics(docs: DataFrame, name: str) -> DataFrame:
    """`docs` with its text statistics in the struct column `name`; a null text counts as empty."""
    return docs.withColumn(name, _statistics.asNondeterministic()(F.col("text")))


def base_failed(stats: str) -> Column:
    words, repeats = F.col(f"{stats}.n_words"), F.col(f"{stats}.n_repeat_words")
    return (words < 50) | (100 * repeats > 50 * words)


def feature(name: str, stats: str) -> Column:
    top, bottom = FEATURES[name]
    return F.coalesce(F.try_divide(F.col(f"{stats}.{top}"), F.col(f"{stats}.{bottom}")), F.lit(0.0))


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        column = values[self.feature]
        return column > self.threshold if self.above else column <= self.threshold


@dataclass(frozen=True)
class Rule:
    """Documents that meet every condition are bad."""

    conditions: tuple[Condition, ...]

    def covers(self, values: dict[str, np.ndarray]) -> np.ndarray:
        return reduce(np.logical_and, (c.holds(values) for c in self.conditions))

    def column(self, stats: str) -> Column:
        tests = [feature(c.feature, stats) > c.threshold if c.above else feature(c.feature, stats) <= c.threshold for c in self.conditions]
        return reduce(Column.__and__, tests)


def _best_condition(values: dict[str, np.ndarray], bad: np.ndarray) -> tuple[float, Condition | None]:
    """The threshold test with the highest gain: bad rows covered times the bits saved on each."""
    total, hits = len(bad), int(bad.sum())
    before = np.log2(hits / total)
    best: tuple[float, Condition | None] = (1e-9, None)
    for name, column in values.items():
        order = np.argsort(column, kind="stable")
        ordered = column[order]
        cuts = np.flatnonzero(np.diff(ordered) > 0)
        if not len(cuts):
            continue
        below = np.cumsum(bad[order])[cuts]
        for above, p, n in ((False, below, cuts + 1), (True, hits - below, total - cuts - 1)):
            gain = np.where(p > 0, p * (np.log2(np.maximum(p, 1) / n) - before), -1.0)
            at = int(gain.argmax())
            if gain[at] > best[0]:
                middle = float((ordered[cuts[at]] + ordered[cuts[at] + 1]) / 2)
                best = (float(gain[at]), Condition(name, above, middle))
    return best


def _grow(values: dict[str, np.ndarray], bad: np.ndarray) -> Rule | None:
    conditions: list[Condition] = []
    while bad.any() and not bad.all() and len(conditions) < MOST_CONDITIONS:
        _, condition = _best_condition(values, bad)
        if condition is None:
            break
        inside = condition.holds(values)
        values, bad = {name: column[inside] for name, column in values.items()}, bad[inside]
        conditions.append(condition)
    return Rule(tuple(conditions)) if conditions else None


def _worth(rule: Rule, values: dict[str, np.ndarray], bad: np.ndarray) -> tuple[float, int]:
    """(share of bad rows among the covered, smoothed; bad rows covered)."""
    covered = rule.covers(values)
    hits = int(bad[covered].sum())
    return (hits + 0.1) / (int(covered.sum()) + 0.2), hits


def learn(values: dict[str, np.ndarray], bad: np.ndarray, aside: np.ndarray, precision: float = LEAST_PRECISION) -> list[Rule]:
    """An ordered list of rules for bad rows.

    Rows marked `aside` prune and judge the rules grown on the others. Learning
    stops at the first rule that is not precise enough or covers too little.
    """
    rules: list[Rule] = []
    left = np.ones(len(bad), bool)
    while True:
        grow, judge = left & ~aside, left & aside
        of = lambda rows: ({name: column[rows] for name, column in values.items()}, bad[rows])
        rule = _grow(*of(grow)) if grow.any() else None
        if rule is None:
            return rules
        shorter = [Rule(rule.conditions[:size]) for size in range(1, len(rule.conditions) + 1)]
        judged = [(candidate, *_worth(candidate, *of(judge))) for candidate in shorter]
        good = [x for x in judged if x[1] >= precision and x[2] >= LEAST_COVERED]
        if not good:
            return rules
        rules.append(max(good, key=lambda x: (x[2], x[1]))[0])
        left &= ~rules[-1].covers(values)


def fit(docs: DataFrame, labels: DataFrame, documents: int = LABELLED_DOCUMENTS) -> list[Rule]:
    """Learns from up to `documents` labelled documents, taken in an order set by a hash of the id."""
    wanted = labels.filter("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    ids = docs.select("doc_id").distinct().join(wanted, "doc_id")
    ids = ids.withColumn("key", F.xxhash64(F.lit("rules"), "doc_id")).orderBy("key", "doc_id").limit(documents)
    texts = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").dropDuplicates(["doc_id"])
    judged = with_statistics(texts, "stats").filter(~base_failed("stats"))
    rows = judged.select("doc_id", "key", "quality", *[feature(name, "stats").alias(name) for name in FEATURES]).toPandas()
    rows = rows.sort_values(["key", "doc_id"])
    values = {name: rows[name].to_numpy(float) for name in FEATURES}
    return learn(values, rows["quality"].to_numpy() == 0, rows["key"].to_numpy() % 3 == 0)


def verdict(rules: list[Rule], stats: str) -> Column:
    """False for the first rule that a document meets, else true."""
    out = F.lit(True)
    for rule in reversed(rules):
        out = F.when(rule.column(stats), False).otherwise(out)
    return out


def keep_by_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of `docs` that pass the base limits and the learned list, with their columns unchanged."""
    stats = free_name(docs, "text_statistics")
    kept = ~base_failed(stats) & verdict(fit(docs, labels), stats)
    return with_statistics(docs, stats).filter(kept).select(*docs.columns)


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics and verdict of every document, one row each.

    `base_failed` marks fewer than 50 words or mostly repeated ones; such
    documents, which include empty and null texts, are never kept.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    rules = fit(docs, read_table(spark, folder, "labels"))
    counted = with_statistics(docs, "stats")
    failed = base_failed("stats")
    return counted.select(
        "doc_id", *[F.col(f"stats.{name}").alias(name) for name in BASE],
        failed.alias("base_failed"), (~failed & verdict(rules, "stats")).alias("kept"),
    )
