import random

from hypothesis import given, settings
from hypothesis import strategies as st

from gavel.llm.decontamination import Matcher, contaminated, drop_contaminated, nearest, plain


def plain_distance(item, text):
    """Least edit distance of item to any substring of text, by dynamic programming."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        above, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (a != b)))
    return min(row)


@settings(max_examples=300, deadline=None)
@given(st.text("abc ", min_size=1, max_size=90), st.text("abc ", max_size=120))
def test_distance_equals_dynamic_programming(item, text):
    assert nearest(item, text)[0] == plain_distance(item, text)


def test_matcher_misses_nothing_within_the_budget():
    rng = random.Random(4)
    items = ["".join(rng.choice("abcdefgh ") for _ in range(rng.randint(40, 120))) for _ in range(12)]
    matcher = Matcher(items)
    for _ in range(300):
        number = rng.randrange(12)
        edited = list(items[number])
        for _ in range(rng.randint(0, 8)):
            at = rng.randrange(len(edited))
            edited[at : at + rng.randint(0, 1)] = rng.choice(["", "x", "a"])
        text = "".join(rng.choice("abcdefgh ") for _ in range(50)) + "".join(edited) + " tail of the text"
        expected = {i for i, item in enumerate(items) if plain_distance(item, text) <= matcher.budgets[i]}
        assert set(matcher.find(text)) == expected


def test_short_items_match_unchanged_and_as_whole_words():
    matcher = Matcher(["who wrote it?", "art", "two plus two is four", "谁写的"])
    texts = {"he asked \"who wrote it?\" twice": {0}, "who wrote it": set(), "a party, a start": set(), "a party of art.": {1}, "two plus two is fou": set(), "书是谁写的呢": {3}}
    assert {text: set(matcher.find(text)) for text in texts} == texts
    assert matcher.find("party art") == {1: (0, 9)}


def test_documents(spark):
    item = "Which river runs through the old town before it meets the northern sea?"
    benchmark = spark.createDataFrame([(1, item), (1, item), (2, None), (3, "Yes"), (None, item), (4, "")], "item_id int, text string")
    rows = [
        (1, "intro  " + item.upper() + " outro", "a"),
        (2, "x " + item.replace("river", "rivr").replace("sea", "seas") + " y", "b"),
        (3, "Yes, an unrelated text about a river.", "c"),
        (4, None, None), (5, "", "e"), (None, item, "f"), (1, item, "g"), (6, "long " * 40_000 + item, "h"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, leaks string")
    found = [(r.doc_id, r.item_id, r.distance) for r in contaminated(docs, benchmark).collect()]
    assert sorted(found, key=str) == sorted([(1, 1, 0), (1, 1, 0), (2, 1, 2), (3, 3, 0), (None, 1, 0), (6, 1, 0)], key=str)
    left = drop_contaminated(docs, benchmark)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [4, 5]
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(rows)
    assert contaminated(docs.limit(0), benchmark).count() == 0
    assert plain(" A\n b ") == "a b"
