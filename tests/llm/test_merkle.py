"""The manifest equals one built level by level in plain Python; a changed row no longer leads to the root."""

import zlib
from hashlib import sha256

import pytest
from gavel.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, root string"


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(row):
    return digest("".join("-" if value is None else f"{len(str(value).encode())}:{value}" for value in row))


def levels(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        below = out[-1]
        out.append([digest("".join(below[i : i + 16])) for i in range(0, len(below), 16)])
    return out


def climb(tree, at):
    """Siblings on the way up as (left, right), one pair for each level."""
    path = []
    for level in tree[:-1]:
        start = at - at % 16
        path.append(("".join(level[start:at]), "".join(level[at + 1 : start + 16])))
        at //= 16
    return path


def expected(rows):
    def order(value):
        return (value is not None, value.encode() if isinstance(value, str) else value or 0)

    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((order(row[0]), leaf(row), row))
    names = sorted(groups, key=order)
    trees = {name: levels([entry[1] for entry in sorted(groups[name])]) for name in names}
    whole = levels([trees[name][-1][0] for name in names])
    out = []
    for nth, name in enumerate(names):
        for at, (_, own, row) in enumerate(sorted(groups[name], key=lambda entry: entry[:2])):
            path = climb(trees[name], at) + climb(whole, nth)
            node = own
            if row[0] is not None and zlib.crc32(str(row[0]).encode()) % 5 == 0 and row[4] is not None:
                node = leaf((*row[:4], "".join(c.lower() if "A" <= c <= "Z" else c for c in row[4])))
            for before, after in path:
                node = digest(before + node + after)
            root = whole[-1][0]
            out.append((row[0], own, trees[name][-1][0], root, digest("".join(a + b for a, b in path)), node, node == root))
    return out


def table(spark, tmp_path, rows):
    spark.createDataFrame([(*row, "a column of the same name") for row in rows], SCHEMA).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    return [tuple(row) for row in merkle.document_manifest(spark, str(tmp_path)).collect()]


def test_proofs_equal_a_tree_built_in_python(spark, tmp_path):
    # One large group over several blocks, groups of exactly one run and one more, a null group, odd values.
    rows = [(i, "web", "en", i % 7, f"Text {i} Ärger") for i in range(700)]
    rows += [(i, "Wiki", None, None, "ABC" if i % 2 else None) for i in range(1000, 1016)]
    rows += [(i, "bé", "fr", 3, "") for i in range(2000, 2017)]
    rows += [(3000, None, None, None, None), (None, "web", "en", 1, "No id"), (5, "web", "en", 5, "repeated id")]
    rows += [(10_000 + i, f"site {i}", "de", 1, "X") for i in range(40)]
    rows += rows[:3]
    key = lambda row: tuple(str(value) for value in row)
    assert sorted(table(spark, tmp_path, rows), key=key) == sorted(expected(rows), key=key)


@pytest.mark.parametrize("count", [0, 1, 2])
def test_small_tables(spark, tmp_path, count):
    rows = [(i, "web", "en", 1, "a") for i in range(count)]
    assert sorted(table(spark, tmp_path, rows)) == sorted(expected(rows) if rows else [])


def test_a_changed_row_is_noticed(spark, tmp_path):
    found = table(spark, tmp_path, [(i, "web", "en", 1, "A capital") for i in range(100)])
    changed = {row[0] for row in found if not row[6]}
    assert changed == {i for i in range(100) if zlib.crc32(str(i).encode()) % 5 == 0}
