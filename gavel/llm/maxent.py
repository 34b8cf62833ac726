"""Language-model scoring with a hashed maximum-entropy model and class-factored softmax.

Words fall into classes of about equal total frequency. The chance of a word is
that of its class, given hashed features of the words before it (previous word,
previous two, and the one before the previous), times the word's share of its
class. The class model is trained by gradient steps: each task adds up the
gradient of its documents, the sums are combined by blocks of features, and the
small weight table goes out again. Word counts come from all training documents;
those of frequent words are sent to every task, all others are joined.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm.shingles import mix, text_slices, word_hashes
from gavel.llm.tables import read_table, stored

FREQUENT = 65_536
CLASSES = 16
FEATURES = 1 << 15
STEPS = 3
SMOOTHING = 0.1
_BLOCKS = 16
_BUFFERED = 1_000_000
_END, _START = np.uint64(0xE0D), np.uint64(0x51A7)
_TEMPLATES = 3


def held_out() -> Column:
    """True for a tenth of the documents, by a checksum of the id; a null id counts as 0."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 10 == 0


def tokens(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(row, token, token before, token before that) for the words of each text and its end."""
    words, rows = word_hashes(raw, offsets)
    counts = np.bincount(rows, minlength=len(offsets) - 1)
    starts = np.cumsum(counts + 3) - (counts + 3)
    out = np.full(int((counts + 3).sum()), _START, dtype=np.uint64)
    out[np.arange(len(words)) + 3 * rows + 2] = words
    out[starts + counts + 2] = _END
    real = np.ones(len(out), bool)
    real[starts] = real[starts + 1] = False
    here = np.flatnonzero(real)
    return np.repeat(np.arange(len(counts)), counts + 1), out[here], out[here - 1], out[here - 2]


def features(last: np.ndarray, older: np.ndarray) -> list[np.ndarray]:
    """Hashed feature numbers of each position, one array per template."""
    keys = (last + np.uint64(1), mix(last) + older, older + np.uint64(3))
    return [(mix(key) % np.uint64(FEATURES)).astype(np.int64) for key in keys]


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n) over all texts; every text adds one end token."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def send() -> pa.RecordBatch:
            words, counts = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])

        for batch in batches:
            for _, raw, offsets in text_slices(batch["text"]):
                held.append(tokens(raw, offsets)[1])
                size += len(held[-1])
                if size >= 4 * _BUFFERED:
                    yield send()
                    held, size = [], 0
        if held:
            yield send()

    return docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """The frequent words, sorted by hash, with counts and classes; all others share the last class."""

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    class_totals: np.ndarray
    total: int
    distinct: int

    @classmethod
    def of(cls, counts: DataFrame) -> Vocabulary:
        row = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total"), F.count("*").alias("distinct")).first()
        top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toPandas()
        number = top["n"].to_numpy(np.int64)
        smoothed = number + SMOOTHING
        whole = row.total + SMOOTHING * (row.distinct + 1)
        classes = np.minimum((np.cumsum(smoothed) - smoothed) / whole * CLASSES, CLASSES - 2).astype(np.int64)
        totals = np.bincount(classes, smoothed, minlength=CLASSES)
        totals[CLASSES - 1] = max(whole - smoothed.sum(), SMOOTHING)
        words = top["word"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(words)
        return cls(words[order], number[order], classes[order], totals, row.total, row.distinct)

    def find(self, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(is frequent, count if so, class) of each token."""
        if not len(self.words):
            return np.zeros(len(word), bool), np.zeros(len(word), np.int64), np.full(len(word), CLASSES - 1)
        at = np.minimum(np.searchsorted(self.words, word), len(self.words) - 1)
        known = self.words[at] == word
        return known, np.where(known, self.counts[at], 0), np.where(known, self.classes[at], CLASSES - 1)


def class_chances(weights: np.ndarray, active: list[np.ndarray]) -> np.ndarray:
    """Softmax over the classes for each position."""
    scores = sum(weights[k][rows] for k, rows in enumerate(active))
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def _gradients(docs: DataFrame, vocabulary, weights) -> DataFrame:
    """(block, data): the gradient of the log likelihood and the number of uses of each feature, summed by blocks of features."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((_TEMPLATES, FEATURES, CLASSES + 1))
        for batch in batches:
            for _, raw, offsets in text_slices(batch["text"]):
                _, word, last, older = tokens(raw, offsets)
                active, kind = features(last, older), vocabulary.value.find(word)[2]
                error = -class_chances(weights.value, active)
                error[np.arange(len(kind)), kind] += 1
                for k, rows in enumerate(active):
                    for c in range(CLASSES):
                        total[k, :, c] += np.bincount(rows, error[:, c], minlength=FEATURES)
                    total[k, :, CLASSES] += np.bincount(rows, minlength=FEATURES)
        parts = [part.astype(np.float32).tobytes() for part in np.split(total, _BLOCKS, axis=1)]
        yield pa.RecordBatch.from_arrays([pa.array(range(_BLOCKS), pa.int32()), pa.array(parts, pa.binary())], ["block", "data"])

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, data in zip(batch["block"].to_pylist(), batch["data"]):
                sums[block] = sums.get(block, 0) + np.frombuffer(data.as_buffer(), np.float32).astype(np.float64)
        parts = [part.astype(np.float32).tobytes() for part in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(parts, pa.binary())], ["block", "data"])

    schema = "block int, data binary"
    return docs.select("text").mapInArrow(add, schema).repartition(_BLOCKS, "block").mapInArrow(combine, schema)


def train(docs: DataFrame, vocabulary: Vocabulary, steps: int = STEPS) -> np.ndarray:
    """Weights by template, feature and class; each step uses its own share of the documents, so all take part once.

    A step divides the gradient by a bound of the curvature, so that it cannot
    overshoot.
    """
    context = docs.sparkSession.sparkContext
    weights, sent = np.zeros((_TEMPLATES, FEATURES, CLASSES), np.float32), context.broadcast(vocabulary)
    for step in range(steps):
        share = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(steps)) == step)
        rows = _gradients(share, sent, context.broadcast(weights)).collect()
        blocks = [np.frombuffer(row["data"], np.float32).reshape(_TEMPLATES, -1, CLASSES + 1) for row in sorted(rows)]
        gradient = np.concatenate(blocks, axis=1)
        weights = weights + gradient[:, :, :CLASSES] / (_TEMPLATES * gradient[:, :, CLASSES:] / 2 + 5)
    return weights.astype(np.float32)


def _scored(docs: DataFrame, vocabulary, weights) -> DataFrame:
    """Sums over each text that need no rare count, and its rare words; `key` tells rows apart."""
    schema = "doc_id long, key long, n_tokens long, n_frequent long, logs double, class_logs double, rare array<long>"

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary.value
        for batch in batches:
            for first, raw, offsets in text_slices(batch["text"]):
                rows, word, last, older = tokens(raw, offsets)
                size = len(offsets) - 1
                known, counts, kind = words.find(word)
                chance = class_chances(weights.value, features(last, older))[np.arange(len(kind)), kind]
                logs = np.where(known, np.log10(counts + SMOOTHING), 0)
                per_row = lambda values: pa.array(np.bincount(rows, values, minlength=size))
                rare = np.append(0, np.cumsum(np.bincount(rows[~known], minlength=size))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, size), pa.array(np.frombuffer(os.urandom(8 * size), np.int64)), pa.array(np.bincount(rows, minlength=size)),
                     per_row(known).cast(pa.int64()), per_row(logs), per_row(np.log10(chance) - np.log10(words.class_totals[kind])),
                     pa.ListArray.from_arrays(pa.array(rare), pa.array(word[~known].view(np.int64)))],
                    ["doc_id", "key", "n_tokens", "n_frequent", "logs", "class_logs", "rare"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, schema)


def score_documents(docs: DataFrame) -> DataFrame:
    """Model and unigram log10 probability of every document row.

    Learns from the documents that are not held out. A null or empty text
    consists of its end token. Without any training document the scores are
    those of a model that has seen nothing.
    """
    context = docs.sparkSession.sparkContext
    training = docs.filter(~held_out())
    counts = stored(count_words(training), "word-counts")
    vocabulary = Vocabulary.of(counts)
    weights = train(training, vocabulary)
    scored = stored(_scored(docs, context.broadcast(vocabulary), context.broadcast(weights)), "partial-scores")
    rare = scored.select("key", F.explode("rare").alias("word")).join(counts, "word")
    rare = rare.groupBy("key").agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + SMOOTHING)).alias("rare_logs"))
    known = F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))
    logs = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) + (F.col("n_tokens") - known) * F.log10(F.lit(SMOOTHING))
    whole = F.log10(F.lit(vocabulary.total + SMOOTHING * (vocabulary.distinct + 1)))
    return scored.join(rare, "key", "left").select(
        "doc_id", held_out().alias("held_out"), "n_tokens", known.alias("n_known"), F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * whole).alias("base_score"), (logs + F.col("class_logs")).alias("score"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores every document of `folder` with a model learned from nine tenths of them."""
    return score_documents(read_table(spark, folder, "documents"))
