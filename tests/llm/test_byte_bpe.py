import hashlib
import os

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from gavel.llm.byte_bpe import BytePairEncoder, decode_ids, encode_texts, read_ranks, token_digests

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD_TEXTS = [None, "", " ", "\n\n  a", "Hello world's  end ", "x" * 30_000, "ab" * 9_000, "naïve 数据 🙂 \x1c\x85 ½", "a" * 3]


@pytest.fixture(scope="module")
def encoder():
    return BytePairEncoder(read_ranks(RANKS))


@pytest.fixture(scope="module")
def library():
    ranks = {entry: rank for rank, entry in enumerate(read_ranks(RANKS))}
    return tiktoken.Encoding("reference", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_perfect_hash_finds_every_entry_and_nothing_else(encoder):
    whole = encoder.whole
    assert sorted(whole.slot_key) == list(range(len(encoder.entries)))
    assert all(whole.find(entry) == rank for rank, entry in enumerate(encoder.entries))
    assert whole.find(b"no such entry in here") == -1


@settings(max_examples=300, deadline=None)
@given(st.text())
def test_ids_equal_the_library_and_decode_to_the_text(encoder, library, text):
    ids = encoder.encode(text)
    assert ids.tolist() == library.encode_ordinary(text)
    assert encoder.decode(ids) == text.encode()


def test_every_character_splits_as_in_the_library(encoder, library):
    codes = [*range(0xD800), *range(0xE000, 0x110000)]
    for start in range(0, len(codes), 50_000):
        # Between a letter, a digit and a sign, a character shows which class it belongs to.
        text = "".join(f"a{chr(code)}1{chr(code)}%" for code in codes[start : start + 50_000])
        assert encoder.encode(text).tolist() == library.encode_ordinary(text)


def test_documents_with_odd_rows(spark, library):
    rows = [(i, t, "kept") for i, t in enumerate(ODD_TEXTS)] + [(1, "", "again"), (None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    got = sorted(token_digests(docs, RANKS).collect(), key=lambda r: (r.doc_id is None, r.doc_id or 0))
    assert len(got) == len(rows)
    for row in got[:-1]:
        text = ODD_TEXTS[row.doc_id] or ""
        ids = library.encode_ordinary(text)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert token_digests(docs.limit(0), RANKS).count() == 0


def test_encode_and_decode_columns(spark, library):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string")
    for row in decode_ids(encode_texts(docs, RANKS), RANKS).collect():
        assert row.token_ids == library.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()
