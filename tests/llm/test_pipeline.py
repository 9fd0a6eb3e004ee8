import random
from collections import Counter

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string"


def prose(seed, n=120):
    """Made-up words."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=5)) for _ in range(n))


def tables(spark, folder, labels=()):
    spark.createDataFrame(list(labels), "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    items = [("item", prose("item", 30)), (None, None)]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def documents(spark, *rows):
    return spark.createDataFrame([(i, text, "en", source, None, "x") for i, text, source in rows], SCHEMA)


def ids(df):
    return sorted((r.doc_id for r in df.collect()), key=str)


def test_one_of_each_text_stays(spark):
    df = documents(spark, (1, "a", "s"), (2, "a", "s"), (2, "a", None), (3, "b", "s"), (1, "only here", "s"), (4, None, "s"),
                   (5, "", "s"), (None, "a", "s"))
    left = pipeline.one_of_each(spark, df, "")
    assert left.columns == df.columns
    assert Counter((r.doc_id, r.text) for r in left.collect()) == Counter(
        [(1, "a"), (1, "only here"), (2, "a"), (3, "b"), (5, ""), (None, "a")])


def test_one_of_near_copies_stays(spark):
    text = prose("near", 3000)
    df = documents(spark, (7, text, "s"), (8, text + " end", "s"), (9, prose("other"), "s"), (10, prose("more"), "s"), (10, text, "s"))
    assert ids(pipeline.one_of_near_copies(spark, df, "")) == [10, 10, 7, 9]


def test_benchmark_passages_go(spark, tmp_path):
    root = tables(spark, tmp_path)
    passage = " ".join(prose("item", 30).split()[5:15])
    df = documents(spark, (1, f"before {passage} after", "s"), (2, " ".join(passage.split()[:9]), "s"), (3, None, None))
    left = pipeline.without_benchmark(spark, df, root)
    assert ids(left) == [2, 3] and left.columns == df.columns


def test_all_stages(spark, tmp_path):
    good = [(i, prose(i), "ab"[i % 2]) for i in range(40)]
    bad = [(100 + i, "!!! $$$ 111 " * 30 + str(i), "a") for i in range(40)]
    df = documents(spark, *good, *bad, (200, good[3][1], None), (201, None, None))
    root = tables(spark, tmp_path, [(i, 1, 0) for i, *_ in good] + [(i, 0, 0) for i, *_ in bad])
    df.write.parquet(f"{root}/documents.parquet")
    left = pipeline.good_quality(spark, df, root)
    assert set(range(40)) <= set(ids(left)) and not set(ids(left)) & set(range(100, 140))
    mix = pipeline.run(spark, root)
    assert mix.columns == df.columns
    assert set(ids(mix)) <= set(range(40)) - {3} | {200, 201}


def test_empty_tables(spark, tmp_path):
    root = tables(spark, tmp_path)
    for _, stage in pipeline.STAGES:
        assert stage(spark, documents(spark, (1, "a", "s")).limit(0), root).count() == 0
