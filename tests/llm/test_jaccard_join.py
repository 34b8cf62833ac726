import random
import re
from itertools import combinations

import pytest

from gavel.llm import jaccard_join
from gavel.llm.components import connected
from gavel.llm.jaccard_join import drop_similar, link_documents


def plain_links(rows):
    """n_shingles and component of every row by comparing all pairs."""
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))})
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            parent[root(a)] = root(b)
    ids = {}
    for i, (doc, _) in enumerate(rows):
        if doc is not None:
            ids[root(i)] = min(doc, ids.get(root(i), doc))
    return sorted(((doc, len(s), ids.get(root(i))) for i, ((doc, _), s) in enumerate(zip(rows, sets))), key=str)


def made_up_rows(seed):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    passage = rng.choices(words, k=60)
    rows = []
    for _ in range(25):
        base = rng.choices(words, k=rng.randint(1, 120))
        for _ in range(rng.choice([1, 1, 2, 3, 14])):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append(copy)
    for _ in range(30):  # mostly one shared passage, with an ending of their own
        rows.append(passage + rng.choices(words, k=rng.randint(0, 30)))
    texts = [" ".join(r).upper() if i % 5 == 0 else "\n".join(r) for i, r in enumerate(rows)]
    texts += [None, "", "  ", "One Two", "one\ttwo", "a b c d e", "a b c d e", "x " * 9000]
    ids = rng.sample(range(10_000), len(texts))
    return [*zip(ids, texts), (None, texts[0]), (None, "all alone here"), (ids[1], texts[1])]


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_all_pairs(spark, seed, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_BUFFERED", 700)  # many small batches, so columns are met again
    rows = made_up_rows(seed)
    docs = spark.createDataFrame([(i, t, 5) for i, t in rows], "doc_id long, text string, row int").repartition(4)
    got = link_documents(docs).collect()
    assert sorted((tuple(r) for r in got), key=str) == plain_links(rows)
    if seed == 1:
        left = drop_similar(docs)
        names = {c for _, n, c in plain_links(rows) if n}  # one row of each component with words stays
        assert left.columns == docs.columns
        assert sorted((r.doc_id for r in left.collect()), key=str) == sorted([*names, *(d for d, n, _ in plain_links(rows) if not n)], key=str)


@pytest.mark.parametrize("shared_endings", [False, True])
def test_templated_pages_that_are_not_similar_take_no_turns(spark, monkeypatch, shared_endings):
    monkeypatch.setattr(jaccard_join, "PAIRS_PER_ENTRY", 0)  # compares only what the turns leave open
    turns = []
    monkeypatch.setattr(jaccard_join, "connected", lambda links: turns.append(1) or connected(links))
    rng = random.Random(7)
    template, endings = [f"t{i}" for i in range(400)], [[f"e{j}-{i}" for i in range(118)] for j in range(60)]
    rows = []
    for i in range(300):  # 77 % of each page is the template, but two pages have only 63 % in common
        own = endings[i % 60] if shared_endings else [f"o{i}-{j}" for j in range(118)]
        rows.append((i, " ".join(template + own[: 118 - rng.randrange(4)])))
    rows += [(1000, " ".join(template[:370])), (1001, " ".join(template[:365]))]  # 71 % of a page
    found = {r.doc_id: r.component_id for r in link_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()}
    expected = {i: i % 60 if shared_endings else i for i in range(300)} | {1000: 1000, 1001: 1000}
    assert {i: found[i] for i in range(300)} == {i: expected[i] for i in range(300)} and found[1001] == 1000
    assert len(turns) <= 6


def test_copies_go_by_row_whatever_their_ids(spark):
    rows = [(1, "one two three"), (1, "one two three"), (2, "one two three"), (2, "a text of its own"), (None, "no id here"), (None, "no id here"), (None, "one two three")]
    rows += [(3, None), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string").repartition(3)
    left = sorted((tuple(r) for r in drop_similar(docs).collect()), key=str)
    assert left == sorted([(1, "one two three"), (2, "a text of its own"), (None, "no id here"), (3, None), (3, None)], key=str)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert link_documents(docs).count() == 0 and drop_similar(docs).count() == 0


def test_components_of_chains_and_repeated_edges(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7), (200, 200)]
    got = {r.node: r.component for r in connected(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100, 200: 200}
