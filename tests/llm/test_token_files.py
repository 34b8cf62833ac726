import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gavel.llm.token_files import WordEncoder, read_token_files, write_token_files

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(PATH)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module")
def words():
    return WordEncoder(PATH, "<u2")


@settings(max_examples=300, deadline=None)
@given(st.text() | st.text("aE'sé́ \x85\x1c \t\n1☃<|endoftext>"))
def test_word_by_word_equals_whole_text(library, words, text):
    assert np.frombuffer(words.encode([text.encode()])[0], "<u2").tolist() == library(text)


def test_words_that_differ_in_case_or_punctuation_are_encoded_once(library):
    words = WordEncoder(PATH, "<u2")
    text = "River river, (river) RIVER?! river's"
    assert np.frombuffer(words.encode([text.encode()])[0], "<u2").tolist() == library(text)
    assert sum("river" in word for word in words.known) <= 3


@pytest.mark.parametrize("text", ["H\u0331 h\u0331, J\u030c. I\u0307", "A\u0341b; a\u0300!", "x\u0338=\u0338 y.\u0301", "Ab|cD<|EndOfText|>e.f,g", "\u212a K'S don't.I'LL"])
def test_capitals_with_accents_and_marks(library, words, text):
    assert np.frombuffer(words.encode([text.encode()])[0], "<u2").tolist() == library(text)


@pytest.mark.parametrize("per_file", [10, 1_000_000])
def test_round_trip(spark, tmp_path, library, per_file):
    texts = ["Hello World", None, "", "It's 42 °C  outside", "word " * 20_000] + [f"text number {i}" for i in range(40)]
    rows = [(1000 - 7 * i, t, i) for i, t in enumerate(texts)] + [(None, "no id", 0), (1000, "twin", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(5)
    folder = f"{tmp_path}/files"
    got = read_token_files(write_token_files(docs, PATH, folder, ids_per_file=per_file), folder).orderBy("start").collect()
    coded = [(d, np.array(library(t or "") + [1], "<u4")) for d, t, _ in rows]
    coded.sort(key=lambda x: (x[0] is not None, x[0] or 0, x[1].astype("<u2").tobytes()))
    assert [r.doc_id for r in got] == [d for d, _ in coded]
    assert [r.n_tokens for r in got] == [len(ids) for _, ids in coded]
    assert [r.ids_crc32 for r in got] == [zlib.crc32(ids.tobytes()) for _, ids in coded]
    assert [r.start for r in got] == np.cumsum([0] + [len(ids) for _, ids in coded])[:-1].tolist()


def test_no_documents(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert read_token_files(write_token_files(docs, PATH, f"{tmp_path}/none"), f"{tmp_path}/none").count() == 0
