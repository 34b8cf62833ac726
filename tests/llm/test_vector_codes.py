"""Codes, errors and codebooks equal a plain version that compares every part with every entry in Python integers."""

import hashlib
import math

import numpy as np
import pytest
from gavel.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain(rows):
    rows = [row for row in rows if row[1] is not None and all(x is not None and math.isfinite(x) for x in row[1])]
    ints = [[math.floor(1024 * x) for x in row[1]] for row in rows]
    width = len(ints[0]) // 4
    parts = [[vector[p * width : (p + 1) * width] for vector in ints] for p in range(4)]
    first = sorted(range(len(rows)), key=lambda i: rows[i][0])[:256]
    books = [[part[i] for i in first] for part in parts]

    def assign(part, book):
        pairs = [min((sum((a - b) ** 2 for a, b in zip(x, entry)), i) for i, entry in enumerate(book)) for x in part]
        return [i for _, i in pairs], [d for d, _ in pairs]

    for _ in range(4):
        for part, book in zip(parts, books):
            nearest, _ = assign(part, book)
            for entry in range(len(book)):
                own = [x for x, i in zip(part, nearest) if i == entry]
                if own:
                    book[entry] = [sum(column) // len(own) for column in zip(*own)]
    found = [assign(part, book) for part, book in zip(parts, books)]
    errors = [sum(errors[i] for _, errors in found) for i in range(len(rows))]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    by_label = {}
    for row, error in zip(rows, errors):
        by_label[row[2]] = by_label.get(row[2], 0) + error
    return [(row[0], "".join(f"{codes[i]:02x}" for codes, _ in found), errors[i], by_label[row[2]], digest) for i, row in enumerate(rows)]


def coded(spark, tmp_path, rows):
    frame = spark.createDataFrame([(*row, "a column of the same name") for row in rows], SCHEMA).repartition(3)
    frame.write.parquet(f"{tmp_path}/embeddings.parquet")
    return [tuple(row) for row in vector_codes.vector_codes(spark, str(tmp_path)).collect()]


@pytest.mark.parametrize("spread", [0.02, 0.3, 9000.0])
def test_codes_equal_a_plain_version(spark, tmp_path, spread):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(30, 8)) * 3 * spread
    rows = [(i, (centres[draw.integers(30)] + draw.normal(size=8) * spread).astype(np.float32).tolist(), int(i % 3) or None) for i in range(900)]
    rows += [(1000 + i, rows[i][1], 7) for i in range(50)]
    odd = [(2000, None, 1), (2001, [None] * 8, 1), (2002, [math.nan] * 8, 1), (2003, [math.inf] + [0.0] * 7, 2)]
    assert sorted(coded(spark, tmp_path, rows + odd)) == sorted(plain(rows + odd))


def test_fewer_vectors_than_entries_and_an_empty_table(spark, tmp_path):
    rows = [(i, [float(i)] * 4, None) for i in range(5)]
    assert sorted(coded(spark, tmp_path / "few", rows)) == sorted(plain(rows))
    assert coded(spark, tmp_path / "none", [(1, None, None)]) == []


def test_bounds_decide_as_a_full_comparison_does():
    draw = np.random.default_rng(4)
    points, book = draw.integers(-50, 50, (3000, 4)), draw.integers(-50, 50, (256, 4))
    book[100:110] = book[:10]  # ties go to the lower index
    close, bounds, _ = vector_codes.compare_all(points, book, 12)
    decided = 0
    for _ in range(5):
        moved = book + draw.integers(-1, 2, book.shape)
        steps = vector_codes._steps(book, moved)
        bounds[:, :-1] -= steps[close]
        bounds[:, -1] -= steps.max()
        book = moved
        close, bounds, least, checked = vector_codes.compare_close(points, book, close, np.maximum(bounds, 0), 8)
        squares = ((points[:, None] - book) ** 2).sum(2)
        assert (close[:, 0] == squares.argmin(1)).all() and (least == squares.min(1)).all()
        assert (bounds[:, :-1] ** 2 <= np.take_along_axis(squares, close, 1)).all()
        decided += (checked <= vector_codes.MOST_KEPT).sum()
    assert decided > 5000
