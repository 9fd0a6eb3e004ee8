"""Landed page files: one JSON array of records per listing page.

A page file sits in a folder named for its run date, as ``DATE/page_N.json`` or
``DATE/DATE_page_N.json``.  Pages are held as rows ``(path, modified_at,
length, content)``: the ``landed_pages`` table, or the same rows read from a
folder of files with :func:`read_page_files`.

Records are read with the fixed 16-field schema, never inferred: unknown fields
are dropped, missing fields and JSON nulls become NULL, and a coordinate given as
a quoted decimal is read as that number.  A file is *valid* when its content is
one complete JSON array; anything else (truncated text, empty content, an
object, trailing text) yields no records and is set aside.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapline import schemas

_DATE_RE = r"(\d{4}-\d{2}-\d{2})/(?:\d{4}-\d{2}-\d{2}_)?page_(\d+)\.json$"


def run_date_of(path: Column) -> Column:
    """The ``yyyy-MM-dd`` folder a page file sits in, as a date."""
    return F.try_to_date(F.regexp_extract(path, _DATE_RE, 1), "yyyy-MM-dd")


def page_number_of(path: Column) -> Column:
    """The ``N`` of ``page_N.json`` or ``DATE_page_N.json``."""
    return F.regexp_extract(path, _DATE_RE, 2).try_cast("long")


def with_page_meta(pages: DataFrame) -> DataFrame:
    """Add ``source_date`` and ``page_number`` parsed from ``path``."""
    return pages.withColumns(
        {"source_date": run_date_of(F.col("path")), "page_number": page_number_of(F.col("path"))}
    )


def _elements(content: Column) -> Column:
    """The JSON text of each element if the content is exactly one array, else NULL.

    The content is parsed as the first of two elements.  The parser stops where the
    outer array ends, so what stands between must be one value, or the second
    element, an array with the content's hash, would not be found after it.
    """
    mark = F.sha1(content)
    both = F.from_json(
        F.concat(F.lit("["), content, F.lit(',["'), mark, F.lit('"]]')),
        T.ArrayType(T.ArrayType(T.StringType())),
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )
    return F.when((F.size(both) == 2) & (F.get(both, F.lit(1)) == F.array(mark)), F.get(both, F.lit(0)))


def is_complete_array(content: Column) -> Column:
    """The content is exactly one JSON array, with nothing before or after it; never NULL."""
    return _elements(content).isNotNull()


def _records(content: Column) -> Column:
    """The record in each element; an element that is no record has only NULL fields."""
    return F.transform(_elements(content), lambda e: F.from_json(e, schemas.RECORD_TEXT_SCHEMA))


def typed_record(rec: Column) -> list[Column]:
    """The 16 fields of a parsed record, coordinates cast from their JSON text."""
    cols = []
    for f in schemas.RECORD_FIELDS:
        c = rec[f]
        if f in schemas.COORDINATE_FIELDS:
            c = c.try_cast("double")
        cols.append(c.alias(f))
    return cols


def valid_pages(pages: DataFrame) -> DataFrame:
    """Page rows whose content is one complete JSON array, with date and page."""
    return with_page_meta(pages).where(is_complete_array(F.col("content")))


def invalid_pages(pages: DataFrame) -> DataFrame:
    """Page rows to set aside: content that is not one complete JSON array."""
    return with_page_meta(pages).where(~is_complete_array(F.col("content")))


def page_records(pages: DataFrame) -> DataFrame:
    """One row per record of every valid page, with its file, date, page and position.

    Nothing is deduplicated: a page landed under both names yields its records
    twice.
    """
    valid = valid_pages(pages)
    exploded = valid.select(
        "path", "source_date", "page_number", F.posexplode(_records(F.col("content"))).alias("position", "rec")
    )
    return exploded.select(
        "path",
        "source_date",
        "page_number",
        F.col("position").cast("int").alias("position"),
        *typed_record(F.col("rec")),
    )


PARSE_MODES = ("permissive", "drop", "fail")
_NUMBER = r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"


def checked_records(pages: DataFrame) -> DataFrame:
    """Every record of all pages with two marks, for use with :func:`in_mode`.

    ``broken`` marks the one row of a page that is not one complete JSON array;
    ``bad`` an element that is not an object, or whose coordinates are neither NULL,
    numbers nor quoted numbers.  What does not fit is NULL.  An empty page has one row
    without a position.  Of a repeated field the last counts, a setting of the session.
    """
    pages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The mark travels with the elements, so that a page is checked once and not for each of its records.
    marked = F.when(is_complete_array(F.col("content")), F.transform(
        F.from_json("content", T.ArrayType(T.VariantType())), lambda e: F.struct(e.alias("rec"), F.lit(False).alias("broken"))))
    broken = F.array(F.struct(F.lit(None).cast(T.VariantType()).alias("rec"), F.lit(True).alias("broken")))
    rows = with_page_meta(pages).select("path", "source_date", "page_number", F.posexplode_outer(F.coalesce(marked, broken)).alias("place", "e"))
    rows = rows.select("path", "source_date", "page_number", F.coalesce("e.broken", F.lit(False)).alias("broken"),
                       F.when(~F.col("e.broken"), F.col("place")).alias("position"), F.col("e.rec").alias("rec"))
    kind = {f: F.schema_of_variant(F.try_variant_get("rec", f"$.{f}", "variant")) for f in schemas.COORDINATE_FIELDS}
    text = {f: F.try_variant_get("rec", f"$.{f}", "string") for f in schemas.RECORD_FIELDS}
    fits = {f: F.coalesce(kind[f].rlike("^(VOID|BIGINT|DOUBLE|DECIMAL.*)$") | ((kind[f] == "STRING") & text[f].rlike(f"^{_NUMBER}$")),
                          kind[f].isNull()) for f in kind}
    is_record = F.schema_of_variant("rec").startswith("OBJECT")
    fields = [F.when(fits[f], text[f].try_cast("double")).alias(f) if f in fits else text[f].alias(f) for f in schemas.RECORD_FIELDS]
    bad = F.col("position").isNotNull() & ~F.coalesce(is_record & fits["longitude"] & fits["latitude"], F.lit(False))
    return rows.select("path", "source_date", "page_number", "position", "broken", bad.alias("bad"), *fields)


def in_mode(checked: DataFrame, mode: str) -> DataFrame:
    """The records to load of ``checked_records`` in a parse mode.

    ``permissive`` keeps a record of NULLs for a broken page and whatever fits of a bad
    element, ``drop`` leaves both out, and ``fail`` raises an error if there are any.
    """
    if mode not in PARSE_MODES:
        raise ValueError(f"parse mode {mode!r} is none of {', '.join(PARSE_MODES)}")
    wrong = F.col("broken") | F.col("bad")
    if mode == "permissive":
        return checked.where(F.col("position").isNotNull() | wrong).drop("broken", "bad")
    if mode == "fail" and (found := checked.where(wrong).select("path").first()):
        raise ValueError(f"{found.path} holds input that does not fit")
    return checked.where(F.col("position").isNotNull() & ~wrong).drop("broken", "bad")


def schema_drift(pages: DataFrame) -> DataFrame:
    """Per valid file: records, and records with unknown fields, missing fields or quoted coordinates."""
    valid = valid_pages(pages)
    content = F.col("content")
    as_maps = F.from_json(content, T.ArrayType(T.MapType(T.StringType(), T.StringType())))
    as_text = F.from_json(
        content,
        T.ArrayType(T.StructType([T.StructField(c, T.StringType()) for c in schemas.COORDINATE_FIELDS])),
    )
    as_num = F.from_json(
        content,
        T.ArrayType(T.StructType([T.StructField(c, T.DoubleType()) for c in schemas.COORDINATE_FIELDS])),
    )
    known = F.array(*[F.lit(f) for f in schemas.RECORD_FIELDS])

    def unknown(m: Column) -> Column:
        return F.exists(F.map_keys(m), lambda k: ~F.array_contains(known, k))

    def missing(m: Column) -> Column:
        return F.size(F.array_except(known, F.coalesce(F.map_keys(m), F.array().cast("array<string>")))) > 0

    def quoted(z: Column) -> Column:
        """A coordinate that has JSON text but no numeric value was given as a string."""
        t, n = z["t"], z["n"]
        return (t["longitude"].isNotNull() & n["longitude"].isNull()) | (
            t["latitude"].isNotNull() & n["latitude"].isNull()
        )

    zipped = F.arrays_zip(as_text.alias("t"), as_num.alias("n"))
    return valid.select(
        "path",
        F.size(as_maps).cast("long").alias("records"),
        F.size(F.filter(as_maps, unknown)).cast("long").alias("unknown_field_records"),
        F.size(F.filter(as_maps, missing)).cast("long").alias("missing_field_records"),
        F.size(F.filter(zipped, lambda z: F.coalesce(quoted(z), F.lit(False)))).cast("long").alias(
            "quoted_coordinate_records"
        ),
    )


def read_page_files(spark: SparkSession, folder: str | list[str]) -> DataFrame:
    """Page rows ``(path, modified_at, length, content)`` from a folder of page files, or from several.

    Paths are given from their date's folder on (``DATE/page_N.json``).  Each file is
    one row, read whole, because a multi-line JSON array cannot be split.  A folder
    that does not exist holds no pages.
    """
    if not folder:
        return spark.createDataFrame([], schemas.LANDED_PAGE_SCHEMA)
    reader = spark.read.format("binaryFile").option("pathGlobFilter", "*page_*.json").option("recursiveFileLookup", "true")
    try:
        files = reader.load(folder.rstrip("/") if isinstance(folder, str) else folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schemas.LANDED_PAGE_SCHEMA)
    rel = F.regexp_extract(F.col("path"), r"(\d{4}-\d{2}-\d{2}/[^/]+)$", 1)
    return files.select(
        rel.alias("path"),
        F.col("modificationTime").alias("modified_at"),
        F.col("length").cast("long").alias("length"),
        F.decode(F.col("content"), "UTF-8").alias("content"),
    )


def read_day_files(spark: SparkSession, folder: str, date) -> DataFrame:
    """Page rows of one run date: only the ``folder/DATE`` sub-folder is listed and read."""
    day = date.isoformat() if hasattr(date, "isoformat") else str(date)
    return read_page_files(spark, f"{folder.rstrip('/')}/{day}")
