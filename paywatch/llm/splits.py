"""The hold-out split that every learned operator respects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASH_STEPS = 1 << 30


def is_held_out(doc_id: Column) -> Column:
    """True for the quarter of documents kept for testing; a NULL id counts as False."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def may_learn_from(doc_id: Column) -> Column:
    """Rows a model may be fitted on: the id is known and not held out."""
    return doc_id.isNotNull() & ~is_held_out(doc_id)


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """About `most` rows (all, if there are fewer), chosen by a hash of `key` so that reruns agree."""
    share = min(1.0, most / max(rows.count(), 1))
    return rows.where(F.pmod(F.xxhash64(F.col(key)), F.lit(HASH_STEPS)) < int(share * HASH_STEPS))
