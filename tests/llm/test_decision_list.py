import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from gavel.llm.decision_list import BASE, Condition, Rule, count_text, document_rules, keep_by_rules, learn, verdict, with_statistics


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    marked = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    dup = sum(x in lines[:i] for i, x in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(marked)


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="ab \n\t#|é\x85 "))
def test_statistics_equal_plain_counts(text):
    assert count_text(text.encode())[: len(BASE)] == plain_counts(text)


def test_learns_conjunctions_and_spares_good_rows():
    rng = np.random.default_rng(1)
    values = {"a": rng.random(6000), "b": rng.random(6000)}
    bad = (values["a"] > 0.8) & (values["b"] <= 0.5) | (values["b"] > 0.95)
    aside = np.arange(6000) % 3 == 0
    rules = learn(values, bad, aside)
    found = np.any([rule.covers(values) for rule in rules], axis=0)
    assert (found & bad).sum() > 0.9 * bad.sum()
    assert (found & ~bad).sum() < 0.02 * (~bad).sum()
    assert learn(values, np.zeros(6000, bool), aside) == []
    assert learn({"a": np.empty(0)}, np.empty(0, bool), np.empty(0, bool)) == []


def test_rules_become_an_ordered_conditional(spark):
    docs = spark.createDataFrame([(1, "a | b"), (2, "a b"), (3, None), (4, "")], "doc_id long, text string")
    rules = [Rule((Condition("bars_per_word", True, 0.1), Condition("chars_per_word", False, 9.0)))]
    rows = with_statistics(docs, "s").select("doc_id", verdict(rules, "s").alias("kept")).collect()
    assert {r.doc_id: r.kept for r in rows} == {1: False, 2: True, 3: True, 4: True}


def test_stage_keeps_columns_and_good_text(spark):
    # Made-up documents: plain words, or the same words with bars between them.
    good = lambda i: " ".join(f"word{(i * 7 + k * k) % 997}" for k in range(80))
    rows = [(i, good(i) if i % 3 else good(i).replace(" ", " | "), i) for i in range(300)]
    docs = spark.createDataFrame(rows + [(None, None, 1), (900, "", 2)], "doc_id long, text string, text_statistics int")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 240)] + [(5, None)], "doc_id long, quality int")
    kept = keep_by_rules(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i in range(300) if i % 3}
    assert keep_by_rules(docs.limit(0), labels.limit(0)).count() == 0


def test_base_limits_at_their_borders(spark, scratch):
    words = lambda start, count: [f"w{k}" for k in range(start, start + count)]
    twice = [*words(0, 25), "between", *words(0, 25)]
    texts = {1: words(0, 49), 2: words(0, 50), 3: twice + words(100, 49), 4: twice + words(100, 48), 5: [], 6: None}
    rows = [(i, None if text is None else " ".join(text)) for i, text in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    got = {r.doc_id: r for r in document_rules(spark, scratch).collect()}
    assert {i for i, r in got.items() if r.base_failed} == {1, 4, 5, 6}
    assert all(r.kept != r.base_failed for r in got.values())
    assert [(got[i].n_words, got[i].n_repeat_words) for i in (3, 4, 6)] == [(100, 50), (99, 50), (0, 0)]
