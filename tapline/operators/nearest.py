"""The nearest other brewery of every brewery, over the whole globe.

Places are points on the unit sphere, sorted into cubes of space, so neither the
180th meridian nor the poles need care.  A place looks at its own cube and those
around it; what it finds nearer than a cube's width is final.  Places that find
nothing so near look again in cubes eight times as wide, which are few by then.
Breweries with equal coordinates are one place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.sources.storage import reliable_checkpoint

EARTH_KM = 6371.0
WIDTHS = [2.0 * 8.0**-k for k in range(5, -1, -1)]  # of the cubes, from 400 m on; the last reach everything


def _neighbours(waiting: DataFrame, places: DataFrame, width: float) -> DataFrame:
    """``(place, chord, nearest)`` for each waiting place with another in the cubes around it."""
    cubes = [F.floor(F.col(c) / width) for c in "xyz"]
    around = waiting.select("place", *(F.col(c).alias(f"from_{c}") for c in "xyz"), *(q.alias(f"c{c}") for q, c in zip(cubes, "xyz")))
    for c in "xyz":
        around = around.withColumn("step", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1)))).withColumn(f"c{c}", F.col(f"c{c}") + F.col("step"))
    others = places.select(F.col("place").alias("nearest"), *"xyz", *(q.alias(f"c{c}") for q, c in zip(cubes, "xyz")))
    chord = F.sqrt(sum(((F.col(c) - F.col(f"from_{c}")) ** 2 for c in "xyz"), F.lit(0.0)))
    pairs = around.join(others, ["cx", "cy", "cz"]).where("place != nearest")
    best = pairs.groupBy("place").agg(F.min(F.struct(chord.alias("chord"), "nearest")).alias("best"))
    return best.select("place", "best.*")


def nearest_other(breweries: DataFrame) -> DataFrame:
    """Per brewery with usable coordinates: ``id``, ``nearest_id`` and ``distance_km``.

    ``breweries`` has a distinct ``id`` with ``latitude`` and ``longitude``.  Ties go to
    the smallest id; a brewery that is the only one has NULL in both.
    """
    usable = reliable_checkpoint(breweries.select("id", "latitude", "longitude").where(
        "id is not null and latitude between -90 and 90 and longitude between -180 and 180"))
    lat, lon = F.radians("latitude"), F.radians("longitude")
    places = reliable_checkpoint(
        usable.groupBy("latitude", "longitude").agg(F.min("id").alias("place"), F.count(F.lit(1)).alias("n"))
        .withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}))
    waiting, found = places.where("n = 1"), []
    for width in WIDTHS:
        final = _neighbours(waiting, places, width)
        found.append(reliable_checkpoint(final if width == WIDTHS[-1] else final.where(F.col("chord") < width)))
        waiting = reliable_checkpoint(waiting.join(found[-1], "place", "left_anti"))
        if waiting.isEmpty():
            break
    apart = reduce(DataFrame.union, found)
    here = usable.join(places.select("latitude", "longitude", "place", "n"), ["latitude", "longitude"])
    second = here.where("id != place").groupBy("place").agg(F.min("id").alias("second"))
    shared = F.col("n") > 1
    km = 2 * EARTH_KM * F.asin(F.when(F.col("chord") < 2, F.col("chord") / 2).when(F.col("chord") >= 2, 1.0))
    return here.join(second, "place", "left").join(apart, "place", "left").select(
        "id",
        F.when(shared & (F.col("id") == F.col("place")), F.col("second")).when(shared, F.col("place")).otherwise(F.col("nearest")).alias("nearest_id"),
        F.when(shared, F.lit(0.0)).otherwise(km).alias("distance_km"))
