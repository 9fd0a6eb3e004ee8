import random

import numpy as np
from pyspark.sql import functions as F

from tapline.llm import quality, queries, toxicity
from tests.compare import data_dir


def test_votes_equal_plain_cosines():
    rng = np.random.default_rng(2)
    counts, labels = rng.random((40, quality.TERMS)).astype(np.float32), rng.integers(0, 2, 40)
    voters = quality.fitted(counts, labels, 8)
    for row, score in zip(counts, voters.scores(counts, 5)):
        vector = row * voters.weight @ voters.directions
        cosine = [float(vector @ v / np.linalg.norm(vector)) for v in voters.vectors]
        best = sorted(range(40), key=lambda i: -cosine[i])[:5]
        assert abs(score - sum(cosine[i] * labels[i] for i in best) / sum(cosine[i] for i in best)) < 1e-3


def test_disguised_words_are_restored():
    # Insults made up of the test data's own list, disguised in the usual ways.
    words = "you are an idiot and a moron stupid trash loser the of that with people there what such".split()
    speller = toxicity.Speller(dict(toxicity.letter_triples(set(words))))
    for hidden, plain in {"1d10t": "idiot", "an i d i o t": "an idiot", "s.t.u.p.i.d": "stupid", "STUUUPID": "stupid", "m0r0n": "moron",
                          "tr@$h": "trash", "The 10 of 2024!": "the 10 of 2024!", "call 555-8039": "call 555-8039", "": ""}.items():
        assert speller.restore(hidden) == plain


def test_viterbi_finds_the_best_of_all_readings():
    rng = random.Random(4)
    speller = toxicity.Speller(dict(toxicity.letter_triples({"idiot", "silo", "toil", "lists", "oil"})))

    def readings(text, at=0):
        if at == len(text):
            yield "", 0.0
            return
        char = text[at]
        options = [(char, 0.0)] if char.isalpha() else [(c, toxicity.SWAPPED) for c in toxicity.LOOKALIKES[char]] + [("", toxicity.DROPPED), (" ", toxicity.SWAPPED)]
        options += [(char, toxicity.KEPT)] if char.isdigit() else []
        options += [("", toxicity.DROPPED)] if char.isalpha() and at and text[at - 1] == char else []
        for rest, weight in readings(text, at + 1):
            yield from ((c + rest, weight + w) for c, w in options)

    def score(out, weight):
        state = "  "
        for c in out:
            if c == " " and state[1] == " ":
                continue
            weight += 0.0 if c.isdigit() else speller.cost(state, c)
            state = "  " if c == " " else state[1] + c
        return weight + (speller.cost(state, " ") if state[1] != " " else 0.0)

    for _ in range(40):
        text = "".join(rng.choice("ilots015$") for _ in range(5))
        best = max(score(*r) for r in readings(text))
        assert any(abs(score(*r) - best) < 1e-9 for r in readings(text) if r[0] == speller.restored(text))


def test_held_out_accuracy(spark):
    labels = spark.read.parquet(data_dir("sf0.1") + "/labels.parquet")
    for query, label, least in ((queries.quality_scores, "quality", 0.98), (queries.toxicity_scores, "toxic", 0.96)):
        rows = query(spark, data_dir("sf0.1")).join(labels, "doc_id").where(F.col("held_out") & F.col(label).isNotNull())
        right, clean = rows.agg(F.avg((F.col("predicted") == F.col(label)).cast("int")), F.avg(F.when(
            F.col(label) == int(label == "quality"), (F.col("predicted") == F.col(label)).cast("int")))).first()
        assert right > least and clean > 0.99


def test_toxicity_learns_from_every_labelled_document(spark):
    # Made-up insults; the second is only in the toxic documents whose hashed ids come last.
    ids = [r.id for r in spark.range(2600).orderBy(F.xxhash64("id"), "id").collect()]
    rows = [(i, f"you are a {'blimfut' if k < 2400 else 'zorbnak'}", 1) for k, i in enumerate(ids)]
    rows += [(i, "you are a friend", 0) for i in range(3000, 3300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    texts = spark.createDataFrame([("a zorbnak",), ("a blimfut",), ("a friend",)], "text string")
    score = toxicity.scored(docs, docs.select(F.col("doc_id").alias("id"), "label"))
    assert [r.s > 0.5 for r in texts.select(score.alias("s")).collect()] == [True, True, False]


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b", 0), (1, "a b", 0), (2, None, 0), (3, "", 0), (None, "x" * 200_000, 0)], "doc_id long, text string, label int")
    some = spark.createDataFrame([(1, 1), (2, 0), (None, 1), (3, None)], "id long, label int")
    for operator in quality, toxicity:
        for labels in some, some.limit(0):
            got = docs.select("doc_id", operator.scored(docs, labels).alias("s")).collect()
            assert len(got) == 5 and all(0 <= r.s <= 1 for r in got)
            assert {r.doc_id: r.s for r in got}[2] == {r.doc_id: r.s for r in got}[3]
        assert docs.limit(0).select(operator.scored(docs.limit(0), some)).count() == 0
