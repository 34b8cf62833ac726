"""Byte-level BPE with a two-tier lookup.

A text is cut by the split pattern into pre-tokens. Tier one is a minimal
perfect hash over the vocabulary: a pre-token that is itself a vocabulary entry
gets its id from one probe. Tier two merges the bytes of any other pre-token,
lowest rank first, with a heap over a doubly linked list, in O(n log n) however
long it is. Each distinct pre-token of a stream is resolved once and remembered
in a table of bounded size.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import heapq
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm.tables import read_table

# Contractions, then letters, digits or other symbols with an optional leading
# space, then white space; `\s` is written as the Unicode property that the
# vocabulary's own library means by it.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[LETTERS]+| ?[NUMBERS]+| ?[^\p{White_Space}LETTERSNUMBERS]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
REMEMBERED = 250_000
_MASK = (1 << 64) - 1
_SPREAD, _SCRAMBLE = 0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9
_LONGEST_REMEMBERED = 64


def read_ranks(path: str) -> list[bytes]:
    """Vocabulary entries in rank order from a file of `base64 rank` lines."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    entries = [b""] * len(pairs)
    for token, rank in pairs:
        entries[int(rank)] = base64.b64decode(token)
    return entries


def _ranges(characters: set[str]) -> str:
    """Characters as the inside of a character class."""
    codes = np.array(sorted(map(ord, characters)))
    if not len(codes):
        return ""
    breaks = np.flatnonzero(np.diff(codes) > 1)
    starts, ends = codes[[0, *(breaks + 1)]], codes[[*breaks, -1]]
    return "".join(f"\\U{start:08x}-\\U{end:08x}" for start, end in zip(starts.tolist(), ends.tolist()))


@functools.cache
def character_classes() -> tuple[str, str, str]:
    """Letters and numbers as the vocabulary's library knows them, and the characters on which `regex` differs.

    The two follow different versions of Unicode, so they disagree on some rare
    characters. The library is asked for every code point.
    """
    single_bytes = {bytes([value]): value for value in range(256)}
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    known, differing = [], set()
    for name in (r"\p{L}", r"\p{N}"):
        library = tiktoken.Encoding("one class", pat_str=name, mergeable_ranks=single_bytes, special_tokens={})
        members = set(library.decode(library.encode_ordinary(every)))
        differing |= members ^ set(regex.findall(name, every))
        known.append(_ranges(members))
    return *known, _ranges(differing)


class PerfectHash:
    """Minimal perfect hash of byte strings: n keys in n slots, one probe a lookup.

    Keys fall into buckets; a displacement per bucket, found largest bucket
    first, sends its keys to free slots. Buckets of one key name their slot.
    """

    def __init__(self, keys: list[bytes]):
        self.keys, n = keys, len(keys)
        self.buckets = max(1, n // 3)
        hashes = [xxhash.xxh3_64_intdigest(key) for key in keys]
        members: list[list[int]] = [[] for _ in range(self.buckets)]
        for index, value in enumerate(hashes):
            members[value % self.buckets].append(index)
        self.displacement = [0] * self.buckets
        self.slot_key = [-1] * n
        free = np.ones(n, dtype=bool)
        order = sorted(range(self.buckets), key=lambda b: -len(members[b]))
        for bucket in order:
            group = members[bucket]
            if len(group) < 2:
                break
            values = np.array([hashes[i] for i in group], dtype=np.uint64)
            start = 1
            while True:
                tries = np.arange(start, start + 512, dtype=np.uint64)[:, None]
                scrambled = (values ^ (tries * np.uint64(_SPREAD))) * np.uint64(_SCRAMBLE)
                slots = ((scrambled ^ (scrambled >> np.uint64(32))) % np.uint64(n)).astype(np.int64)
                ordered = np.sort(slots, axis=1)
                fits = free[ordered].all(axis=1) & (np.diff(ordered, axis=1) > 0).all(axis=1)
                if fits.any():
                    self.displacement[bucket] = start + int(fits.argmax())
                    break
                start += 512
            for index in group:
                slot = self._slot(hashes[index], self.displacement[bucket])
                self.slot_key[slot], free[slot] = index, False
        left = iter(np.flatnonzero(free).tolist())
        for bucket in order:
            if len(members[bucket]) == 1:
                slot = next(left)
                self.displacement[bucket] = -slot - 1
                self.slot_key[slot] = members[bucket][0]

    def _slot(self, value: int, displacement: int) -> int:
        if displacement < 0:
            return -displacement - 1
        scrambled = ((value ^ (displacement * _SPREAD & _MASK)) * _SCRAMBLE) & _MASK
        return (scrambled ^ (scrambled >> 32)) % len(self.keys)

    def find(self, key: bytes) -> int:
        """The key's index, or -1."""
        if not self.keys:
            return -1
        value = xxhash.xxh3_64_intdigest(key)
        index = self.slot_key[self._slot(value, self.displacement[value % self.buckets])]
        return index if index >= 0 and self.keys[index] == key else -1


class BytePairEncoder:
    """Encodes and decodes texts with the entries of a ranked vocabulary."""

    def __init__(self, entries: list[bytes], classes: tuple[str, str, str] | None = None):
        letters, numbers, differing = classes or character_classes()
        self.entries = entries
        self.whole = PerfectHash(entries)
        self.ranks = {entry: rank for rank, entry in enumerate(entries)}
        # The exact classes are long lists of ranges, so only texts that need them are split by them.
        self.split = regex.compile(SPLIT_PATTERN.replace("LETTERS", r"\p{L}").replace("NUMBERS", r"\p{N}")).findall
        self.split_exactly = regex.compile(SPLIT_PATTERN.replace("LETTERS", letters).replace("NUMBERS", numbers)).findall
        self.differs = re.compile(f"[{differing}]").search if differing else lambda text: None
        self.known: dict[str, bytes] = {}

    def merge(self, piece: bytes) -> list[int]:
        """Ids of a byte string: the adjacent pair of lowest rank, leftmost first, is merged until none is left."""
        ranks, size = self.ranks, len(piece)
        after = list(range(1, size + 1))
        before = list(range(-1, size - 1))
        ends = after.copy()
        heap = []
        for at in range(size - 1):
            rank = ranks.get(piece[at : at + 2])
            if rank is not None:
                heap.append((rank, at, at + 2))
        heapq.heapify(heap)
        while heap:
            _, at, end = heapq.heappop(heap)
            right = after[at]
            if right >= size or ends[right] != end or ends[at] != right:
                continue
            ends[at], ends[right] = end, -1
            after[at] = after[right]
            if after[at] < size:
                before[after[at]] = at
                rank = ranks.get(piece[at : ends[after[at]]])
                if rank is not None:
                    heapq.heappush(heap, (rank, at, ends[after[at]]))
            left = before[at]
            if left >= 0:
                rank = ranks.get(piece[left:end])
                if rank is not None:
                    heapq.heappush(heap, (rank, left, end))
        out, at = [], 0
        while at < size:
            out.append(ranks[piece[at : ends[at]]])
            at = after[at]
        return out

    def resolve(self, token: str) -> bytes:
        """A pre-token's ids as little-endian unsigned 32-bit integers."""
        piece = token.encode()
        index = self.whole.find(piece)
        ids = np.array([index] if index >= 0 else self.merge(piece), dtype="<u4").tobytes()
        if len(token) <= _LONGEST_REMEMBERED:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            self.known[token] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        known, resolve = self.known.get, self.resolve
        split = self.split if text.isascii() or not self.differs(text) else self.split_exactly
        return np.frombuffer(b"".join([known(t) or resolve(t) for t in split(text)]), dtype="<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        entries = self.entries
        return b"".join([entries[i] for i in ids.tolist()])


_ENCODERS: dict[str, BytePairEncoder] = {}


def _encoder(key: str, entries: list[bytes], classes: tuple[str, str, str]) -> BytePairEncoder:
    """One encoder per worker process and vocabulary."""
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = BytePairEncoder(entries, classes)
    return _ENCODERS[key]


def _vocabulary(spark: SparkSession, path: str):
    entries = read_ranks(path)
    missing = [value for value in range(256) if bytes([value]) not in set(entries)]
    if missing:
        raise ValueError(f"{path} lacks {len(missing)} single bytes; such a vocabulary cannot encode every text")
    return hashlib.sha256(b"\n".join(entries)).hexdigest(), spark.sparkContext.broadcast((entries, character_classes()))


def encode_texts(docs: DataFrame, ranks_path: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """`docs` with the ids of its text column as an array; a null text has none."""
    key, vocabulary = _vocabulary(docs.sparkSession, ranks_path)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(key, *vocabulary.value)
        for batch in batches:
            rows = [encoder.encode(value or "") for value in batch.to_pylist()]
            offsets = np.cumsum([0] + [len(row) for row in rows]).astype(np.int32)
            flat = np.concatenate(rows).astype(np.int32) if rows else np.empty(0, np.int32)
            yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))

    return docs.withColumn(ids, encode(F.col(text)))


def decode_ids(docs: DataFrame, ranks_path: str, ids: str = "token_ids", data: str = "decoded") -> DataFrame:
    """`docs` with the bytes that its ids stand for; null ids decode to nothing."""
    _, vocabulary = _vocabulary(docs.sparkSession, ranks_path)

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known, _ = vocabulary.value
        for batch in batches:
            yield pa.array([b"".join([known[i] for i in row or ()]) for row in batch.to_pylist()], pa.binary())

    return docs.withColumn(data, decode(F.col(ids)))


def token_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """One row per document: its number of ids and digests of the ids and of their decoded bytes.

    Encodes each whole text, then decodes the ids. Both happen in one pass, so
    no id leaves the task. Rows keep their `doc_id`, null or repeated; a null or
    empty text has no ids.
    """
    key, vocabulary = _vocabulary(docs.sparkSession, ranks_path)
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(key, *vocabulary.value)
        decimals = [str(rank) for rank in range(len(encoder.entries))]
        for batch in batches:
            counts, of_ids, of_bytes = [], [], []
            for value in batch["text"]:
                ids = encoder.encode(value.as_py() or "")
                counts.append(len(ids))
                of_ids.append(hashlib.sha256(" ".join([decimals[i] for i in ids.tolist()]).encode()).hexdigest())
                of_bytes.append(hashlib.sha256(encoder.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_bytes, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(digest, schema)


def document_token_digests(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Byte-level BPE of every document in `folder`, checked by digests of ids and decoded bytes.

    The vocabulary defaults to `byte_bpe_50k.tiktoken` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return token_digests(read_table(spark, folder, "documents"), ranks_path)
