"""How dirty the loaded directory is: text variants and implausible coordinates.

These reports run over gold rows and only count; nothing is corrected, because
loads keep values untouched.  They size the cleanup a consumer has to do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapline.functions import count_true


def _norm(c: Column) -> Column:
    return F.lower(F.trim(c))


def state_mismatches(gold: DataFrame) -> DataFrame:
    """Per date: rows whose ``name_state`` disagrees with ``name_state_province``.

    ``kind`` is ``missing_state`` (state NULL, province present),
    ``case_or_space`` (equal after lower-casing and trimming spaces) or
    ``different``.
    """
    st, prov = F.col("name_state"), F.col("name_state_province")
    kind = (
        F.when(st.isNull() & prov.isNotNull(), F.lit("missing_state"))
        .when(st.isNotNull() & prov.isNotNull() & (st != prov) & (_norm(st) == _norm(prov)), F.lit("case_or_space"))
        .when(st.isNotNull() & prov.isNotNull() & (st != prov), F.lit("different"))
    )
    return (
        gold.withColumn("kind", kind)
        .where(F.col("kind").isNotNull())
        .groupBy("source_date", "kind")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def coordinate_anomalies(gold: DataFrame) -> DataFrame:
    """Per date: rows with half a coordinate pair, (0, 0), values out of range, or a pair that looks swapped."""
    lat, lon = F.col("latitude"), F.col("longitude")
    both = lat.isNotNull() & lon.isNotNull()
    out_of_range = both & ((F.abs(lat) > 90) | (F.abs(lon) > 180))
    swapped = both & (F.abs(lat) > 90) & (F.abs(lat) <= 180) & (F.abs(lon) <= 90)
    return gold.groupBy("source_date").agg(
        F.count(F.lit(1)).alias("rows"),
        count_true(lat.isNull() != lon.isNull()).alias("half_missing"),
        count_true(both & (lat == 0) & (lon == 0)).alias("zero_zero"),
        count_true(out_of_range).alias("out_of_range"),
        count_true(swapped).alias("looks_swapped"),
    )


def type_variants(gold: DataFrame) -> DataFrame:
    """Brewery types stored in more than one spelling (case, surrounding spaces), with counts."""
    typed = gold.where(F.col("type_brewery").isNotNull()).withColumn("normalized_type", _norm(F.col("type_brewery")))
    counts = typed.groupBy("normalized_type", "type_brewery").agg(F.count(F.lit(1)).alias("rows"))
    spellings = counts.groupBy("normalized_type").agg(F.count(F.lit(1)).alias("spellings"))
    return (
        counts.join(spellings, "normalized_type")
        .where(F.col("spellings") > 1)
        .select("normalized_type", F.col("type_brewery").alias("brewery_type"), "rows", "spellings")
    )
