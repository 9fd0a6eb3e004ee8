import numpy as np
import pytest

from tapline.llm import codes

NAN = float("nan")


def plain(points, parts, entries, rounds):
    """Codes and codebooks by comparing every part with every entry."""
    split = [np.array(p) for p in np.split(points, parts, axis=1)]
    books = [p[:entries].copy() for p in split]
    for left in range(rounds, -1, -1):
        nearest = [np.argmin(((p[:, None] - b) ** 2).sum(2), 1) for p, b in zip(split, books)]
        for p, b, near in zip(split, books, nearest) if left else ():
            for k in np.unique(near):
                b[k] = p[near == k].sum(0) // (near == k).sum()
    errors = sum(((p - b[near]) ** 2).sum(1) for p, b, near in zip(split, books, nearest))
    return np.array(nearest).T, np.array(books), errors


@pytest.mark.parametrize("seed", range(20))
def test_trees_assign_like_plain_search(seed):
    random = np.random.default_rng(seed)
    points = random.integers(-9, 9, (random.integers(1, 900), random.integers(1, 5))).astype(float) * random.choice([1, 50])
    points[: len(points) // 3] = points[0]
    entries = points[random.integers(0, len(points), random.integers(1, 60))]
    near, sums, counts = codes.assign(codes.Tree(points, random.choice([1, 32])), entries)
    assert (near == np.argmin(((points[:, None] - entries) ** 2).sum(2), 1)).all()
    assert (counts == np.bincount(near, minlength=len(entries))).all()
    assert all((sums[k] == points[near == k].sum(0)).all() for k in range(len(entries)))


def test_far_nodes_are_settled_whole(monkeypatch):
    points = np.repeat([[0.0, 0.0], [1000.0, 0.0]], 500, axis=0) + np.tile([[0.0, 1.0], [1.0, 0.0]], (500, 1))
    tree = codes.Tree(points, 32)
    tree.points = None  # a leaf's points are only looked at when it stays undecided
    tree.points = np.full_like(points, np.nan)
    near, _, counts = codes.assign(tree, np.array([[0.0, 0.0], [1000.0, 0.0]]))
    assert counts.tolist() == [500, 500] and (near == (points[:, 0] > 500)).all()


def test_codes_match_plain_rounds(spark):
    random = np.random.default_rng(5)
    vectors = random.normal(size=(700, 8)).astype(np.float32)
    vectors[100:130] = vectors[7]
    rows = [(k, v.tolist(), "x", 1.0) for k, v in enumerate(vectors)]
    bad = [(900, None, "x", 1.0), (901, [1.0, None] * 4, "x", 1.0), (902, [NAN] * 8, "x", 1.0), (903, [float("inf")] * 8, "x", 1.0)]
    df = spark.createDataFrame(bad + rows[::-1], "vec_id long, embedding array<float>, code string, error double").repartition(5)
    found, books = codes.encoded(df, parts=2, entries=30, rounds=3, scale=100)
    near, want, errors = plain(np.floor(vectors.astype(float) * 100), 2, 30, 3)
    got = sorted(found.collect())
    assert [r.id for r in got] == list(range(700)) and (books == want).all()
    assert [r.code for r in got] == near.tolist() and [r.error for r in got] == errors.tolist()


def test_few_none_and_uneven_vectors(spark):
    kind = "vec_id long, embedding array<float>"
    found, books = codes.encoded(spark.createDataFrame([], kind))
    assert found.count() == 0 and books.size == 0
    found, books = codes.encoded(spark.createDataFrame([(1, [1.0] * 4), (1, [1.0] * 4), (None, [2.0] * 4)], kind))
    assert books.shape == (4, 3, 1) and sorted(r.error for r in found.collect()) == [0, 0, 0]
    for rows in ([(1, [1.0] * 4), (2, [1.0] * 8)], [(1, [1.0] * 6)], [(1, [1e30] * 4)], [(1, [])]):
        with pytest.raises(ValueError):
            codes.encoded(spark.createDataFrame(rows, kind))
