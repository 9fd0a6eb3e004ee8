"""Corpus reports, each a function of ``(spark, tables_folder)``.

Every one reads its whole tables and returns one row per document or page.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.llm import (archives, codes, decontaminate, domain, exact_dedup, line_dedup, main_text, mixing, quality,
                         simhash, token_files, toxicity)
from tapline.llm.common import saved
from tapline.llm.labelled import held_out
from tapline.sources.tables import read_table


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_dedup.exact_duplicates(read_table(spark, root, "documents"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose fingerprints over three-word shingles differ in two bits or fewer."""
    return simhash.near_duplicates(read_table(spark, root, "documents"), shingle=3, max_bits=2)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Per document: words inside ten-word passages of the benchmark, and the items they come from."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    rows = decontaminate.contamination(documents, read_table(spark, root, "benchmark"), window=10)
    return rows.select(
        "doc_id", "found.n_words", decontaminate.words_hit().alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (F.size("found.spans") > 0).alias("contaminated"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all sources by weight takes from each document."""
    rows = mixing.mixed(read_table(spark, root, "documents"), weights=(5, 2, 1), most=3.0)
    return rows.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages as packages, and return what the packages hold of each."""
    pages = archives.read_packages(archives.archived(read_table(spark, root, "pages")))
    digest = F.coalesce(F.sha2("payload", 256), "payload_digest")
    size = F.coalesce(F.octet_length("payload"), "payload_bytes").cast("long")
    return pages.select("page_id", size.alias("payload_bytes"), digest.alias("payload_digest"), "record_type", "refers_to")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    rows = main_text.extracted(read_table(spark, root, "pages"))
    return rows.withColumn("n_chars", F.char_length("text").cast("long"))


def _judged(spark: SparkSession, root: str, label: str, parts: int, part: int, scored) -> DataFrame:
    """Scores of all documents, learned from labels outside the held-out part."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    held = held_out(F.col("doc_id"), parts, part)
    labels = read_table(spark, root, "labels").where(~held).select(F.col("doc_id").alias("id"), F.col(label).alias("label"))
    score = scored(documents, labels)
    return documents.select("doc_id", held.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is of good quality; a third of the labels is held out."""
    return _judged(spark, root, "quality", 3, 1, quality.scored)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic; a fifth of the labels is held out."""
    return _judged(spark, root, "toxic", 5, 0, toxicity.scored)


def domain_scores(spark: SparkSession, root: str) -> DataFrame:
    """How much more each document reads like the benchmark's texts than like the corpus."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    return domain.scored(documents, read_table(spark, root, "benchmark"))


def distinct_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the lines that repeat an earlier line, but for one character at most."""
    return line_dedup.without_repeats(read_table(spark, root, "documents").select("doc_id", "text"))


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding as a code of four bytes, with the error of its codes and of its label's."""
    rows = read_table(spark, root, "embeddings").select(F.struct("vec_id", "label").alias("row"), "embedding")
    found, books = codes.encoded(rows, id_col="row", parts=4, entries=256, rounds=4, scale=1024)
    found = saved(found.select("id.*", "code", "error"), "vector-codes")
    totals = found.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return found.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.array_join(F.transform("code", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "").alias("code"), "error", "label_error",
        F.lit(hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()).alias("codebooks_sha256"))


def token_ids(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token id files, and return what these hold of each.

    ``tokenizer`` is a tokenizer's file; by default the byte-level one in the folder
    that the environment variable ``TOKENIZER_DIR`` names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = token_files.write_token_files(read_table(spark, root, "documents"), tokenizer, end_id=0)
    return token_files.read_token_files(files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
