import random
import re

from pyspark.sql import functions as F

from tapline.llm import decontaminate
from tapline.sources.tables import read_table
from tests.compare import data_dir


def split(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute(text, items, window):
    words, hit, found = split(text), set(), set()
    for item, item_text in items:
        own = split(item_text)
        size = min(window, len(own))
        runs = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if size else ()
        for at in range(len(words) - size + 1 if size else 0):
            if tuple(words[at : at + size]) in runs:
                hit |= set(range(at, at + size))
                found.add(str(item))
    return len(words), len(hit), sorted(found)


def check(spark, docs, items, window, **options):
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    bench = spark.createDataFrame(items, "item_id long, text string")
    rows = decontaminate.contamination(df, bench, window=window, **options)
    got = {r.doc_id: (r.n, r.hit, r["items"]) for r in rows.select(
        "doc_id", F.col("found.n_words").alias("n"), decontaminate.words_hit().alias("hit"), F.col("found.items")).collect()}
    assert got == {d: brute(t, items, window) for d, t in docs}


def test_random_texts_over_few_words(spark):
    rng = random.Random(5)

    def text(n):
        return rng.choice([" ", "-", "\n"]).join(rng.choice("abAB1é") for _ in range(n))

    docs = [(i, text(rng.randrange(60))) for i in range(80)] + [(90, None), (91, ""), (92, "a " * 50_000)]
    items = [(i, text(n)) for i, n in enumerate([0, 1, 2, 3, 4, 5, 6, 7, 8, 9])] + [(3, "a b a b"), (20, None)]
    check(spark, docs, items[3:], 4)
    check(spark, docs, items, 4)
    check(spark, docs, items[4:], 5, block_bytes=20)  # several blocks of the benchmark


def test_no_rows_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "a b c", 5, None), (1, "a b c", 5, "x")], "doc_id long, text string, found int, item string")
    items = spark.createDataFrame([(None, "a b"), (4, "b c")], "item_id long, text string")
    got = decontaminate.contamination(docs, items, window=2).collect()
    assert [r.found["items"] for r in got] == [["4"], ["4"]] and got[0].found.spans == [(0, 3)]
    assert {r.item for r in got} == {None, "x"}
    assert decontaminate.contamination(docs, items.limit(0)).first().found.spans == []
    assert decontaminate.contamination(docs.limit(0), items).count() == 0


def test_table(spark):
    docs = [tuple(r) for r in read_table(spark, data_dir("odd"), "documents").select("doc_id", "text").collect()]
    items = [tuple(r) for r in read_table(spark, data_dir("odd"), "benchmark").select("item_id", "text").collect()]
    check(spark, docs, items, 10)
