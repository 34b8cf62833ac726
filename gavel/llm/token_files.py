"""Documents as flat files of token ids with 64-bit offsets, in ascending document order.

Texts are encoded where they are read; only their ids are shuffled, into ranges
of document ids. Each range becomes one file of unsigned integers and one index
file of 64-bit document ids and offsets. The number of ids before a file, its
base, is a prefix sum over the files' sizes. Readers map files into memory
where the storage is a mounted one.
"""

from __future__ import annotations

import os
import re
import string
import uuid
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gavel.llm.tables import read_table, stored
from gavel.session import new_work_dir

END_ID = 1
IDS_PER_FILE = 16_000_000
REMEMBERED = 1_000_000
_LONGEST_REMEMBERED = 64
_MARKS = string.punctuation.replace("'", "")


def open_storage(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder given as Spark writes it (`file:/a`, `hdfs://...`, `/a`)."""
    if folder.startswith("file:"):
        folder = "/" + folder[5:].lstrip("/")
    return fs.FileSystem.from_uri(folder)


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space, each distinct word once.

    Such a tokenizer treats every word alone, so a text's ids are those of its
    words in turn. Where it also lower-cases and keeps letters and punctuation
    apart, words that differ only in case or in what follows them count as one.
    """

    def __init__(self, path: str, width: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.type, self.known = {"<u2": "H", "<u4": "I"}[width], {}
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.folds = normalizer is not None and normalizer.normalize_str(string.ascii_uppercase) == string.ascii_lowercase
        self.splits = splitter is not None and all(len(splitter.pre_tokenize_str(f"ab{mark}")) == 2 for mark in _MARKS)

    def _words(self, texts: list[bytes]) -> pa.Array:
        """The words of each text, with some empty ones."""
        if self.folds:
            # A capital may compose with an accent that follows it where the small letter doesn't, and the reverse.
            texts = [text if b"\xcc" in text or b"\xcd" in text else text.lower() for text in texts]
        column = pa.array(texts, pa.large_string())
        if self.splits:
            column = pc.replace_substring_regex(column, f"([A-Za-z])([{re.escape(_MARKS)}])", r"\1 \2")
        return pc.ascii_split_whitespace(column)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Each text's ids as unsigned integers of the set width."""
        words, known = self._words(texts), self.known
        if len(known) > REMEMBERED:
            known.clear()
        coded = words.values.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        new = [word for word in distinct if word not in known]
        for start in range(0, len(new), 20_000):
            part = new[start : start + 20_000]
            found = self.tokenizer.encode_batch_fast(part, add_special_tokens=False)
            known.update((word, array(self.type, ids.ids).tobytes()) for word, ids in zip(part, found))
        ids = pa.array([known[word] for word in distinct], pa.large_binary()).take(coded.indices)
        for word in new:
            if len(word) > _LONGEST_REMEMBERED:
                del known[word]
        _, offsets, data = ids.buffers()
        ends = np.frombuffer(offsets, np.int64)[words.offsets.to_numpy()].tolist()
        return [data[start:end].to_pybytes() for start, end in zip(ends, ends[1:])]


_ENCODERS: dict[tuple[str, str], WordEncoder] = {}


def _encoder(path: str, width: str) -> WordEncoder:
    """One encoder per worker process, so that later tasks find its words."""
    if (path, width) not in _ENCODERS:
        _ENCODERS[path, width] = WordEncoder(path, width)
    return _ENCODERS[path, width]


def id_width(tokenizer_path: str) -> str:
    """The smallest unsigned type that holds every id of a vocabulary."""
    from tokenizers import Tokenizer

    return "<u2" if Tokenizer.from_file(tokenizer_path).get_vocab_size(with_added_tokens=True) <= 1 << 16 else "<u4"


def _encoded(docs: DataFrame, path: str, width: str, end_id: int, cuts: list[float]) -> DataFrame:
    """(file_no, doc_id, ids) of every document; null ids come first."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(path, width), np.array([end_id], width).tobytes()
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                ids = [x + end for x in encoder.encode([(value.as_py() or "").encode() for value in part["text"]])]
                numbers = part["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy()
                files = np.searchsorted(np.array(cuts, np.float64), numbers.astype(np.float64), side="right")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(files.astype(np.int32)), part["doc_id"], pa.array(ids, pa.binary())], ["file_no", "doc_id", "ids"]
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "file_no int, doc_id long, ids binary")


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = END_ID, ids_per_file: int = IDS_PER_FILE) -> DataFrame:
    """Writes all documents and returns the manifest: one row per file, with its base.

    Files get new names in every attempt; the manifest lists those of the tasks
    that finished, so a task that runs twice does no harm.
    """
    width = id_width(tokenizer_path)
    size = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    files = 1 + size // (3 * ids_per_file)
    steps = [part / files for part in range(1, files)]
    cuts = sorted(set(docs.select(F.col("doc_id").cast("long")).approxQuantile("doc_id", steps, 0.1 / files))) if steps else []

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, root = open_storage(folder)
        storage.create_dir(root)
        current, stream = None, None

        def finish() -> pa.RecordBatch:
            stream.close()
            offsets = np.cumsum([0] + sizes).astype("<u8")
            with storage.open_output_stream(f"{root}/{name}.idx") as index:
                index.write(np.array(numbers, "<i8").tobytes() + offsets.tobytes())
            row = {"file_no": current, "name": name, "n_docs": len(sizes), "n_null_ids": nulls, "n_tokens": int(offsets[-1])}
            return pa.RecordBatch.from_pylist([row], schema)

        schema = pa.schema([("file_no", pa.int32()), ("name", pa.string()), ("n_docs", pa.int64()), ("n_null_ids", pa.int64()), ("n_tokens", pa.int64())])
        for batch in batches:
            for file_no, number, ids in zip(*(batch[c] for c in ("file_no", "doc_id", "ids"))):
                if file_no.as_py() != current:
                    if stream:
                        yield finish()
                    current, name = file_no.as_py(), f"tokens-{file_no.as_py():06d}-{uuid.uuid4().hex[:8]}"
                    sizes, numbers, nulls = [], [], 0
                    stream = storage.open_output_stream(f"{root}/{name}.bin")
                stream.write(ids.as_buffer())
                sizes.append(len(ids.as_buffer()) // int(width[-1]))
                nulls += not number.is_valid
                numbers.append(number.as_py() or 0)
        if stream:
            yield finish()

    coded = _encoded(docs, tokenizer_path, width, end_id, cuts)
    ordered = coded.repartition(len(cuts) + 1, "file_no").sortWithinPartitions("file_no", "doc_id", "ids")
    rows = ordered.mapInArrow(write, "file_no int, name string, n_docs long, n_null_ids long, n_tokens long")
    before = F.sum("n_tokens").over(Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1))
    return stored(rows, "token-manifest").withColumns({"base": F.coalesce(before, F.lit(0)), "width": F.lit(width)})


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """One row per document: where its ids start among all, how many there are, and their checksum.

    The checksum is the unsigned crc32 of the ids as little-endian unsigned
    32-bit integers, whatever width the files have.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, root = open_storage(folder)
        for file in (row for batch in batches for row in batch.to_pylist()):
            with storage.open_input_stream(f"{root}/{file['name']}.idx") as index:
                raw = index.read()
            numbers = np.frombuffer(raw, "<i8", file["n_docs"])
            offsets = np.frombuffer(raw, "<u8", offset=8 * file["n_docs"]).astype(np.int64)
            path = f"{root}/{file['name']}.bin"
            if isinstance(storage, fs.LocalFileSystem):
                ids = np.memmap(path, dtype=file["width"], mode="r")
            else:
                with storage.open_input_stream(path) as data:
                    ids = np.frombuffer(data.read(), file["width"])
            for start in range(0, len(numbers), 10_000):
                part = slice(start, min(start + 10_000, len(numbers)))
                sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(offsets[part], offsets[part.start + 1 : part.stop + 1])]
                unknown = np.arange(part.start, part.stop) < file["n_null_ids"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(numbers[part], mask=unknown), pa.array(file["base"] + offsets[part]),
                     pa.array(np.diff(offsets[part.start : part.stop + 1])), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    files = max(1, manifest.count())
    return manifest.repartition(files).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Writes every document of `folder` as token ids and returns what the files hold.

    The tokenizer defaults to `word_bpe_49k.json` in the folder that TOKENIZER_DIR
    names. A null or empty text has only the end id; rows with the same
    `doc_id` follow each other in the order of their ids.
    """
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    target = new_work_dir(spark, "token-files")
    return read_token_files(write_token_files(read_table(spark, folder, "documents"), tokenizer_path, target), target)
