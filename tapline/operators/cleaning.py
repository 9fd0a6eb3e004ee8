"""Repairs of listed values and of single missed listings, as tables apart from gold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapline import schemas
from tapline.operators.changes import snapshot_dates, values_struct
from tapline.operators.dedup import snapshot_gold_rows
from tapline.operators.matching import may_match
from tapline.sources.storage import reliable_checkpoint

TEXT_FIELDS = [f for f in schemas.VALUE_FIELDS if f not in schemas.COORDINATE_FIELDS]


def trimmed(text: Column) -> Column:
    """Text without Unicode white space at its ends; NULL if nothing is left."""
    return F.nullif(F.regexp_replace(text, r"(?U)^\s+|\s+\z", ""), F.lit(""))


def usable(latitude: Column, longitude: Column) -> Column:
    """The pair is a place on earth other than (0, 0); never NULL."""
    inside = latitude.between(-90, 90) & longitude.between(-180, 180)
    return F.coalesce(inside & ~((latitude == 0) & (longitude == 0)), F.lit(False))


def cleaned(rows: DataFrame) -> DataFrame:
    """``rows`` with clean values, and ``corrected_fields`` naming those that were changed.

    Text is trimmed, and NULL where that leaves nothing.  The type is lower-cased; the
    state is taken from the province where it is missing or only its case differs.
    Swapped coordinates change places, and a pair that is no place becomes NULL.
    Cleaning clean rows changes nothing.
    """
    # One step after the other, so that no text is trimmed twice.
    trim = rows.select("source_date", "id", values_struct("old_"), *(
        trimmed(F.col(f)).alias(f) if f in TEXT_FIELDS else F.col(f) for f in schemas.VALUE_FIELDS))
    state, province, lat, lon = (F.col(f) for f in ("state", "state_province", "latitude", "longitude"))
    clean = trim.withColumns({
        "brewery_type": F.lower("brewery_type"),
        "state": F.when(state.isNull() | (F.lower(state) == F.lower(province)), province).otherwise(state),
        "latitude": F.when(usable(lat, lon), lat).when(usable(lon, lat), lon),
        "longitude": F.when(usable(lat, lon), lon).when(usable(lon, lat), lat)})
    changed = [F.when(~F.col(f"old_values.{f}").eqNullSafe(F.col(f)), F.lit(f)) for f in schemas.VALUE_FIELDS]
    return clean.select("source_date", *schemas.RECORD_FIELDS, F.array_compact(F.array(*changed)).alias("corrected_fields"))


def missed_listings(snapshots: DataFrame, listed: DataFrame | None = None) -> DataFrame:
    """Breweries that one snapshot missed between two that list them, with their values of the date before.

    ``landed_without_id`` says whether that snapshot has the same values without an id.
    ``listed`` may give the gold rows of ``snapshots`` where these are written already.
    The gaps are found from ids and dates alone; only rows that fill one are joined.
    """
    dates = snapshot_dates(snapshots)
    seen = snapshots.where(F.col("id").isNotNull()).join(F.broadcast(dates), "source_date")  # a row per snapshot date
    seen = seen.groupBy("id").agg(F.collect_set("idx").alias("on"))
    gaps = F.filter("on", lambda k: F.array_contains("on", k + 2) & ~F.array_contains("on", k + 1))
    missed = seen.select("id", F.explode(gaps).alias("k")).join(F.broadcast(dates.select(
        (F.col("idx")).alias("k"), F.col("source_date").alias("before"), F.col("next_date").alias("missed"))), "k")
    missed = reliable_checkpoint(missed.select(F.col("id").alias("i"), "before", "missed"))
    gold = (snapshot_gold_rows(snapshots) if listed is None else listed).where(F.col("id").isNotNull()).select("source_date", "id", values_struct())
    gold = may_match(gold, F.xxhash64("id", "source_date"), missed.select(F.xxhash64("i", "before").alias("key")))
    found = gold.join(missed, (F.col("id") == F.col("i")) & (F.col("source_date") == F.col("before"))).select(
        F.col("missed").alias("source_date"), "id", "values")
    nameless = snapshots.where(F.col("id").isNull()).select(F.col("source_date").alias("d"), values_struct("nameless_")).distinct()
    found = found.join(nameless, (F.col("source_date") == F.col("d")) & F.col("values").eqNullSafe(F.col("nameless_values")), "left")
    return found.select("source_date", "id", "values.*", F.col("d").isNotNull().alias("landed_without_id"))
