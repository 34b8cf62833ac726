import math
import random
import zlib
from collections import Counter

from gavel.llm.maxent import score_documents


def words_of(text):
    return [*(text or "").lower().split(), None]


def test_counts_and_base_scores_equal_plain_ones_and_context_helps(spark, monkeypatch):
    monkeypatch.setattr("gavel.llm.maxent.FREQUENT", 40)  # so that most words are joined
    rng = random.Random(2)
    chain = {i: rng.choices(range(80), k=3) for i in range(80)}
    rows = []
    for doc in range(700):
        word, text = rng.randrange(80), []
        for _ in range(60):
            text.append(f"W{word}" if doc % 2 else f"w{word}")
            word = rng.choice(chain[word])
        rows.append((doc, " ".join(text)))
    rows += [(5000, None), (5001, ""), (5002, "never seen before"), (3, rows[3][1]), (None, "w1 w2")]
    docs = spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id long, text string, key int")
    aside = lambda doc: zlib.crc32(str(doc).encode() if doc is not None else b"") % 10 == 0
    counts = Counter(w for d, t in rows if not aside(d) for w in words_of(t))
    total, distinct = sum(counts.values()), len(counts)
    got = score_documents(docs).collect()
    assert len(got) == len(rows)
    texts, gain = dict(rows), 0
    for r in got:
        words = words_of(texts[r.doc_id])
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (aside(r.doc_id), len(words), sum(w in counts for w in words), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0
        gain += (r.score - r.base_score) * r.held_out
    assert gain > 100  # held-out text is much likelier with context than without


def test_no_documents(spark):
    assert score_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
