import hashlib
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tapline.llm import exact_dedup
from tapline.sources.tables import read_table
from tests.compare import data_dir

SCHEMA = "doc_id long, text string, keep_id string, fingerprint int"


def expected(rows):
    groups = defaultdict(list)
    for doc, text in rows:
        groups[text or ""].append(doc)
    return {(doc, max(i for i in groups[text or ""]), len(groups[text or ""]), doc == max(groups[text or ""]),
             hashlib.sha256((text or "").encode()).hexdigest()) for doc, text in rows}


def found(df):
    return {(r.doc_id, r.keep_id, r.group_size, r.kept, r.text_sha256) for r in df.collect()}


def test_pieces_combine_to_the_whole():
    data = bytes(range(256)) * 40_000  # more than one slab of chunks
    cut = 1_234_567

    def halves(value):
        return value >> 31, value & (2**31 - 1)

    first, second = (halves(exact_dedup.fingerprint(x)) for x in (data[:cut], data[cut:]))
    assert exact_dedup.joined(first, cut, second) == halves(exact_dedup.fingerprint(data))
    plain = sum(b * pow(exact_dedup.BASES[0], i, exact_dedup.PRIMES[0]) for i, b in enumerate(data[:9000]))
    assert plain % exact_dedup.PRIMES[0] == halves(exact_dedup.fingerprint(data[:9000]))[0]


def test_groups_of_odd_texts(spark):
    long = "x yé " * 60_000
    rows = [(1, "a"), (2, "a"), (3, None), (4, ""), (5, "A"), (6, "a "), (7, long), (8, long), (9, long + "."), (10, "a"),
            (11, "\x00"), (12, "\x00\x00")]
    df = spark.createDataFrame([(i, t, "clash", 0) for i, t in rows], SCHEMA).repartition(5)
    assert found(exact_dedup.exact_duplicates(df)) == expected(rows)


def test_repeated_rows_null_ids_and_no_rows(spark):
    df = spark.createDataFrame([(1, "a", "", 0), (1, "a", "", 0), (None, "a", "", 0), (None, "b", "", 0)], SCHEMA)
    got = sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in exact_dedup.exact_duplicates(df).collect())
    assert got == [(0, 0, 1, True), (0, 1, 3, False), (1, 1, 3, True), (1, 1, 3, True)]
    assert exact_dedup.exact_duplicates(df.limit(0)).count() == 0


def test_equal_fingerprints_of_different_texts_are_told_apart(spark):
    @F.arrow_udf(LongType())
    def constant(texts):
        return pa.array([7] * len(texts), pa.int64())

    rows = [(1, "ab"), (2, "ba"), (3, "ab"), (4, "ba"), (5, "bb"), (6, "b")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert found(exact_dedup.exact_duplicates(df, hashed=constant)) == expected(rows)


def test_tables(spark):
    for scale in ("odd", "sf0.01"):
        docs = read_table(spark, data_dir(scale), "documents").select("doc_id", "text")
        assert found(exact_dedup.exact_duplicates(docs)) == expected([tuple(r) for r in docs.collect()])
