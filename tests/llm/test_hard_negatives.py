import numpy as np
import pytest
from pyspark.sql import functions as F

from tapline.llm import hard_negatives as mining


def plain(rows, positives=3, negatives=2):
    """The same result from all scores."""
    ids, labels = (np.array([r[k] for r in rows]) for k in (0, 2))
    vectors = np.floor(256 * np.array([r[1] for r in rows])).astype(int)
    out = set()
    for k in np.flatnonzero(ids % 10 == 0):
        scores = vectors @ vectors[k]
        order = np.lexsort((ids, -scores))
        for p in [j for j in order if labels[j] == labels[k] and j != k][:positives]:
            inside = [j for j in order if labels[j] != labels[k] and 80 * scores[p] <= 100 * scores[j] <= 100 * scores[p]]
            out |= {(ids[k], ids[p], n + 1, ids[j], scores[p], scores[j]) for n, j in enumerate(inside[:negatives])}
    return out


def columns(df):
    return {(r.anchor_id, r.positive_id, r["rank"], r.negative_id, r.positive_score, r.negative_score) for r in df.collect()}


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_matches_all_scores(spark, monkeypatch, spread):
    monkeypatch.setattr(mining, "BUCKET", 50)
    monkeypatch.setattr(mining, "ANCHORS", 7)
    random = np.random.default_rng(3)
    centres = random.normal(size=(6, 8))
    vectors = (centres[random.integers(0, 6, 600)] + spread * random.normal(size=(600, 8))) * random.choice([0.1, 1, 3], (600, 1))
    vectors[50:80], vectors[90:95] = vectors[10], 0
    rows = [(k, v.tolist(), int(random.integers(0, 4))) for k, v in enumerate(vectors)]
    odd = [(1000, None, 1), (1010, [1.0] * 8, None), (1020, [float("nan")] * 8, 1), (1030, [None] * 8, 1), rows[20]]
    df = spark.createDataFrame([(*r, "clash") for r in rows + odd], "vec_id long, embedding array<double>, label int, rank string").repartition(6)
    got = columns(mining.hard_negatives(df, F.col("vec_id") % 10 == 0, positives=3, negatives=2))
    assert got == plain(rows) and got


def test_rows_out_of_reach_are_not_scored():
    random = np.random.default_rng(0)
    vectors = np.concatenate([random.normal([100, 0, 0, 0], 1, (40, 4)), random.normal([0, 100, 0, 0], 1, (60, 4))]).round()
    bucket = mining.Bucket(np.arange(100), np.zeros(100), vectors)
    scores = bucket.scores(vectors[:2], np.array([9000.0, 1e6]))
    assert (scores[0, :40] == vectors[:40] @ vectors[0]).all() and (scores[0, 40:] == mining.NO_SCORE).all()
    assert (scores[1] == mining.NO_SCORE).all()


def test_no_rows_and_single_labels(spark):
    kind = "vec_id long, embedding array<float>, label int"
    for rows in ([], [(0, [1.0, 2.0], 1)], [(0, [1.0, 2.0], 1), (1, [1.0, 2.0], 1)], [(0, [1.0, 2.0], 1), (1, [1.0, 2.0], 2)]):
        assert mining.hard_negatives(spark.createDataFrame(rows, kind), F.col("vec_id") % 10 == 0).count() == 0
