import math
from collections import Counter

from tapline.llm import domain


def test_losses_equal_plain_counting(spark):
    corpus = [(1, "the cat sat"), (2, "dogs é run far"), (3, None), (4, ""), (5, "zz" * 40), (5, "zz" * 40),
              (6, "".join(map(chr, range(0x400, 0x480)))), (7, "long \U0001f600 text " * 9000)]
    wanted = [(1, "a cat, the cat"), (2, None)]
    docs = spark.createDataFrame([(*r, 0) for r in corpus], "doc_id long, text string, score int")
    rows = domain.scored(docs, spark.createDataFrame(wanted, "id long, text string")).collect()
    characters = len(set("".join(t or "" for _, t in corpus + wanted)))

    def runs(text):
        symbols = [0] * (domain.ORDER - 1) + list(text or "")
        return [tuple(symbols[i : i + domain.ORDER]) for i in range(len(symbols) - domain.ORDER + 1)]

    def loss(texts, text):
        seen = Counter(g[k:] for _, t in texts for g in runs(t) for k in range(domain.ORDER))
        before = Counter(g[k:-1] for _, t in texts for g in runs(t) for k in range(domain.ORDER))
        total = 0
        for gram in runs(text):
            p = 1 / characters
            for k in range(domain.ORDER - 1, -1, -1):
                p = (seen[gram[k:]] + domain.SMOOTHING * p) / (before[gram[k:-1]] + domain.SMOOTHING)
            total -= math.log(p)
        return total / max(1, len(text or ""))

    assert len(rows) == len(corpus)
    for r in rows:
        text = dict(corpus)[r.doc_id]
        a, b = loss(wanted, text), loss(corpus, text)
        assert r.n_tokens == len(text or "")
        assert max(abs(r.target_loss - a), abs(r.background_loss - b), abs(r.score - (b - a))) < 1e-4


def test_texts_like_the_target_score_higher(spark):
    docs = spark.createDataFrame([(i, "numbers 12 34 56 " * 9 if i % 9 == 0 else "plain words in a row " * 9) for i in range(90)], "id long, text string")
    target = spark.createDataFrame([("78 90 numbers",)], "text string")
    got = domain.scored(docs, target, "id").collect()
    assert min(r.score for r in got if r.id % 9 == 0) > max(r.score for r in got if r.id % 9)
    assert domain.scored(docs.limit(0), target, "id").count() == 0


def test_rare_characters_keep_their_meaning(spark):
    # Made up for the test: two texts in a script that is rare in a corpus of many characters.
    common = [(k, "".join(map(chr, range(33, 120))) * 3) for k in range(20)]
    docs = spark.createDataFrame([*common, (100, "\u05d0\u05d1\u05d2 " * 5), (101, "\u05d3\u05d4\u05d5 " * 5)], "doc_id long, text string")
    got = {r.doc_id: r.score for r in domain.scored(docs, spark.createDataFrame([("\u05d0\u05d1\u05d2 " * 5,)], "text string")).collect()}
    assert got[100] > got[101] + 1
