"""Leaving out rows that cannot match before they are joined."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITMAP_BITS = 2**26  # 8 MB: the most that ``may_match`` ever broadcasts


def may_match(rows: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """The rows whose ``key`` may be among ``keys`` (one column of longs): none is missed.

    ``keys`` may have any number of rows; what is broadcast is a bitmap of their
    hashes with a fixed number of bits.  Where an exact join follows, this keeps
    the wide rows that cannot match out of its shuffle.
    """
    def spot(c: Column) -> Column:
        return F.pmod(F.xxhash64(c), F.lit(BITMAP_BITS))

    at = spot(F.col(f"`{keys.columns[0]}`"))
    bitmap = keys.groupBy(F.bitmap_bucket_number(at).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("_bits"))
    marked = rows.withColumn("_spot", spot(key))
    bit = F.bitmap_bit_position("_spot")
    byte = F.conv(F.hex(F.substring("_bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    hit = F.floor(byte / F.pow(F.lit(2), bit % 8)).cast("int") % 2 == 1
    joined = marked.join(F.broadcast(bitmap), F.bitmap_bucket_number("_spot") == F.col("_bucket"))
    return joined.where(hit).drop("_spot", "_bucket", "_bits")
