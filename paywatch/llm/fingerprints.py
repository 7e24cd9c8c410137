"""Document fingerprints: threshold-scaled sketches of word pairs.

A sketch keeps every shingle hash below a fixed fraction of the hash range, so its size follows the text's, sketches
of parts can be united, and containment between texts of very different length can be estimated without bias. A
fingerprint is the sorted sketch in hexadecimal, eight digits for each hash.

Everything is built-in SQL expressions. Documents are put next to their successor in id order without a global sort:
ids fall into ranges of about equal size, each range is ordered on its own, and the first document of every range is
also handed to the range before. Texts are shuffled once, before they are sketched.

Defined results: a NULL text counts as empty and has an empty fingerprint; two empty sketches are alike (1) if the
texts' words are equal and else not (0); rows with equal ids follow each other in a fixed order; rows without id come
first; a single document is its own successor. Only doc_id and text are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paywatch.llm.written import written

#: Share of the shingle hashes that a sketch retains, as 1 / SCALE.
SCALE = 4
_HASH_BITS = 32
#: Documents in a range of ids, about.
ROWS_PER_RANGE = 2_000
#: Stretches of equally many documents; each is cut into ranges by its own density of ids.
STRETCHES = 100
#: Ranges that rows without id are spread over.
RANGES_WITHOUT_ID = 1_000


def words_of(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def bound(name: str, value: str, body: str) -> str:
    """SQL for `body` with `name` bound to `value`, so that lambdas in `body` don't work it out for every element."""
    return f"get(transform(array({value}), {name} -> {body}), 0)"


def sketch_of(words: str) -> Column:
    """Distinct hashes of adjacent word pairs (the last word alone) that lie below the threshold, from a column of words."""
    pairs = bound("w", words, f"transform(w, (word, i) -> shiftrightunsigned(xxhash64(word, get(w, i + 1)), {64 - _HASH_BITS}))")
    return F.expr(f"CAST(array_distinct(filter({pairs}, h -> h < {(1 << _HASH_BITS) // SCALE})) AS ARRAY<INT>)")


def fingerprint_of(sketch: Column) -> Column:
    return F.concat_ws("", F.transform(F.sort_array(sketch), lambda h: F.lpad(F.hex(h), 8, "0")))


def likeness(one: str, other: str) -> Column:
    """Estimated Jaccard likeness of two texts from their sketches, columns `<name>_sketch` and `<name>_hash`."""
    shared = F.size(F.array_intersect(f"{one}_sketch", f"{other}_sketch"))
    united = F.size(f"{one}_sketch") + F.size(f"{other}_sketch") - shared
    return F.when(united > 0, shared / united).otherwise((F.col(f"{one}_hash") == F.col(f"{other}_hash")).cast("double"))


def containment(one: Column | str, other: Column | str) -> Column:
    """Estimated share of the first text's shingles that the second has too, from their sketches; NULL if the first
    sketch is empty. It stays unbiased however much longer the second text is."""
    return F.try_divide(F.size(F.array_intersect(one, other)), F.size(one))


def united(sketches: DataFrame, *keys: str) -> DataFrame:
    """One `sketch` for each value of ``keys``: that of all their texts' shingles together."""
    hashes = sketches.select(*keys, F.explode("sketch").alias("_hash"))
    return hashes.groupBy(*keys).agg(F.sort_array(F.collect_set("_hash")).alias("sketch"))


def _sketched(rows: DataFrame, text: str, name: str) -> DataFrame:
    words = f"{name}_words"
    return (
        rows.withColumn(words, words_of(F.col(text)))
        .withColumn(f"{name}_hash", F.hash(words)).withColumn(f"{name}_sketch", sketch_of(words)).drop(words)
    )


def _with_range(docs: DataFrame) -> DataFrame:
    """Add id_range: about ROWS_PER_RANGE documents of adjacent ids share one; far-off ids do not widen the others."""
    shares = F.lit([i / STRETCHES for i in range(STRETCHES + 1)])
    bounds, rows = docs.select(F.percentile_approx("doc_id", shares, STRETCHES * 100), F.count("doc_id")).first()
    bounds = sorted(set(bounds or [0]))
    ranges = max(1, round(rows / ROWS_PER_RANGE / STRETCHES))  # in each stretch
    stretches = F.lit(bounds).cast("array<bigint>")
    stretch = F.greatest(F.lit(1), F.size(F.filter(stretches, lambda low: low <= F.col("doc_id"))))
    low, high = F.get(stretches, stretch - 1), F.coalesce(F.get(stretches, stretch), F.lit(bounds[-1]) + 1)
    part = F.floor((F.col("doc_id") - low) / F.greatest(high - low, F.lit(1)) * ranges)
    inside = F.least(F.greatest(part, F.lit(0)), F.lit(ranges - 1))
    spread = F.pmod(F.xxhash64("text"), F.lit(RANGES_WITHOUT_ID))
    return docs.withColumn("has_id", F.col("doc_id").isNotNull()).withColumn(
        "id_range", F.when(F.col("has_id"), stretch * ranges + inside).otherwise(spread)
    )


def with_range_heads(docs: DataFrame) -> DataFrame:
    """Rows with their range, and after each range (handed = 1) the first row of the next; after the last comes the first."""
    key = ["has_id", "id_range"]
    ranged = _with_range(docs)
    in_order = Window.partitionBy(F.lit(0)).orderBy(*key)  # a row for each range, not for each document
    to_end = in_order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = F.coalesce(F.lag(F.struct(*key)).over(in_order), F.last(F.struct(*key)).over(to_end))
    # Written, so that Spark knows its size: it is sent to all tasks if small, and no text is shuffled for it.
    heads = written(ranged.groupBy(*key).agg(F.min("doc_id").alias("first_id")).withColumn("before", before), "range-heads")
    handed = ranged.join(heads, key).where(F.col("doc_id").eqNullSafe(F.col("first_id"))).select(
        *docs.columns, F.col("before.has_id").alias("has_id"), F.col("before.id_range").alias("id_range"), F.lit(1).alias("handed")
    )
    return ranged.withColumn("handed", F.lit(0)).unionByName(handed)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """doc_id, fingerprint, n_chars and sketch of every document."""
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return _sketched(rows, "text", "own").select(
        "doc_id", F.length("text").alias("n_chars"), fingerprint_of(F.col("own_sketch")).alias("fingerprint"),
        F.col("own_sketch").alias("sketch"),
    )


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of each document and of its edited text, and how like they are.

    The edited text has the last quarter of the document's code points replaced by the first as many of the next
    document. near_edited and near_next compare the document's fingerprint with the edited text's and the next one's;
    held_by_edited is the share of the document that the edited text still holds.
    """
    rows = with_range_heads(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    in_order = Window.partitionBy("has_id", "id_range").orderBy("handed", "doc_id", F.xxhash64("text"), "text")
    following = F.lead(F.struct("text", "own_sketch", "own_hash")).over(in_order)
    rows = _sketched(rows.repartition("has_id", "id_range"), "text", "own").withColumn("next", following).where("handed = 0")
    rows = rows.select("*", "next.text", "next.own_sketch", "next.own_hash").toDF(
        *rows.columns, "next_text", "next_sketch", "next_hash"
    )
    rows = rows.withColumn("n_chars", F.length("text").cast("long"))
    replaced = F.floor(F.col("n_chars") / 4).cast("int")
    kept = F.substring(F.col("text"), F.lit(1), F.col("n_chars").cast("int") - replaced)
    rows = rows.withColumn("edited", F.concat(kept, F.substring(F.col("next_text"), F.lit(1), replaced)))
    return _sketched(rows, "edited", "edited").select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint_of(F.col("own_sketch")).alias("fingerprint"), fingerprint_of(F.col("edited_sketch")).alias("edited_fingerprint"),
        likeness("own", "edited").alias("near_edited"), likeness("own", "next").alias("near_next"),
        containment("own_sketch", "edited_sketch").alias("held_by_edited"),
    )
