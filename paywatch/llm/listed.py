"""Rows whose key is in a list, without moving the other rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS_OF_A_KEY = 16
#: 16 MB. With more keys, more rows pass the bitmap and are left to the join.
MOST_BITS = 1 << 27


def maybe_listed(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose `key` is among `keys`, and few others: those whose hash is marked in a bitmap that every task gets."""
    bits = min(max(BITS_OF_A_KEY * keys.count(), 1), MOST_BITS)
    place = F.pmod(F.xxhash64(key), F.lit(bits)) + 1
    bucket, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    bitmaps = keys.groupBy(bucket.alias("bucket")).agg(F.bitmap_construct_agg(bit).alias("bitmap"))
    byte = F.conv(F.hex(F.substring("bitmap", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = F.bit_get(byte, (bit % 8).cast("int")) == 1
    return rows.join(F.broadcast(bitmaps), (bucket == F.col("bucket")) & marked).select(*rows.columns)


def listed(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose `key` is among `keys`, a written table without repeats. Only they, and few others, are shuffled."""
    # Spark would move a semi-join ahead of the bitmap.
    return maybe_listed(rows, keys, key).join(keys, key).select(*rows.columns)
