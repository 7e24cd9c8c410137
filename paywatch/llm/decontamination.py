"""Find benchmark items that leaked into documents.

Every window of a document that is as long as a benchmark item gets a SimHash of its five-word shingles. Windows and
items of the same length whose fingerprints differ in at most RADIUS bits meet through a multi-index: the 64 bits are
cut into RADIUS + 1 blocks, one of which must be equal. Candidates are verified by the exact similarity of their
shingles, weighted by how often each occurs.

Only built-in SQL expressions run. Two things keep the work in proportion to the leaks. First, a window of similarity
THRESHOLD shares at least LEAST_SHARED of its shingles with an item of its length, so windows with fewer shingles of
such items are passed over without loss; a bitmap of bounded size answers that (a false hit costs time, never a
result). Second, the 64 bit counts of a SimHash are packed into 16 integers whose running sums give any window's counts by subtraction.

Defined results: NULL and empty texts match nothing, nor do items of fewer than five words; a repeated document gives
repeated matches; of several windows matching one item, the most similar (then first) is reported. Only doc_id and
text, item_id and text are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paywatch.llm.fingerprints import bound, words_of

SHINGLE_WORDS = 5
THRESHOLD = 0.8
#: Two lists of n shingles have similarity THRESHOLD if they share this part of n (less a margin for rounding).
LEAST_SHARED = 2 * THRESHOLD / (1 + THRESHOLD) - 1e-9
#: Fingerprints of similarity 0.8 differ in 10 of 64 bits on average; a window and its neighbours rarely all exceed 15.
RADIUS = 15
_BLOCKS = RADIUS + 1
_BLOCK_BITS = 64 // _BLOCKS
#: Bits of the bitmap for each shingle of the benchmark, and bits in all at most.
_BITS_PER_SHINGLE = 64
_MOST_BITS = 1 << 26
#: A SimHash's counts: four fields of 15 bits in each of 16 integers, so items may have some 8,000 words.
_PACKS = 16
_FIELD = 15
_EACH_FIELD = sum(1 << _FIELD * k for k in range(4))


def shingle_hashes(words: str) -> Column:
    """A hash for each run of SHINGLE_WORDS words, from a column of words; none for shorter texts."""
    following = ", ".join(f"get(w, i + {k})" for k in range(1, SHINGLE_WORDS))
    starts = f"slice(w, 1, greatest(size(w) - {SHINGLE_WORDS - 1}, 0))"
    return F.expr(bound("w", words, f"transform({starts}, (word, i) -> xxhash64(word, {following}))"))


def _running_counts(shingles: str) -> Column:
    """For each pack, the running sums of the bit counts over an array of shingle hashes, starting from 0."""
    bits = " + ".join(f"shiftleft(shiftright(h, 4 * pack + {k}) & 1L, {_FIELD * k})" for k in range(4))
    sums = f"aggregate({shingles}, array(0L), (sums, h) -> array_append(sums, element_at(sums, -1) + {bits}))"
    return F.expr(f"transform(sequence(0, {_PACKS - 1}), pack -> {sums})")


def _fingerprint(first: str, after: str, size: str) -> str:
    """SQL for the SimHash of the `size` shingles between two places of the running counts: bits that more than half have set."""
    lift = f"({(1 << _FIELD - 1) - 1}L - {size} div 2) * {_EACH_FIELD}L"
    raised = f"shiftright(get(sums, {after}) - get(sums, {first}) + {lift}, {_FIELD - 1}) & {_EACH_FIELD}L"
    gathered = " | ".join(f"shiftright(raised, {(_FIELD - 1) * k})" for k in range(4))
    packs = f"transform(transform(counts, sums -> {raised}), (raised, pack) -> shiftleft(({gathered}) & 15L, 4 * pack))"
    return f"aggregate({packs}, 0L, (all, bits) -> all | bits)"


def _blocks(fingerprint: Column) -> Column:
    return F.array(*(
        F.struct(F.lit(k).alias("block"), F.shiftrightunsigned(fingerprint, k * _BLOCK_BITS).bitwiseAND(F.lit((1 << _BLOCK_BITS) - 1)).alias("value"))
        for k in range(_BLOCKS)
    ))


def _first_equal_block(differing: str) -> Column:
    """The lowest block without a differing bit: a pair that meets in several blocks counts in this one."""
    ones = sum(1 << _BLOCK_BITS * k for k in range(_BLOCKS))
    unequal = " | ".join(f"shiftrightunsigned({differing}, {k})" for k in range(_BLOCK_BITS))
    return F.expr(bound("equal", f"~({unequal}) & {ones}L", f"bit_count((equal & -equal) - 1) div {_BLOCK_BITS}"))


def _counted(shingles: str) -> str:
    """Shingle hashes numbered by occurrence, so that plain set operations count repeats."""
    return bound("s", shingles, "transform(s, (h, i) -> xxhash64(h, size(filter(slice(s, 1, i), x -> x = h))))")


def _items(benchmark: DataFrame) -> DataFrame:
    """item_id, item_shingles, size (their number), item_counted (numbered by occurrence) and item_fingerprint."""
    items = benchmark.select("item_id", words_of(F.col("text")).alias("words")).select(
        "item_id", shingle_hashes("words").alias("item_shingles")
    ).where(F.size("item_shingles") > 0)
    counted = items.select("*", F.size("item_shingles").alias("size"), _running_counts("item_shingles").alias("counts"))
    return counted.select(
        "item_id", "item_shingles", "size", F.expr(_counted("item_shingles")).alias("item_counted"),
        F.expr(_fingerprint("0", "size", "size")).alias("item_fingerprint"),
    )


def _places(h: str, bits: int) -> list[str]:
    """SQL for the two bits that mark h."""
    return [f"pmod({h}, {bits}L)", f"pmod(shiftright({h}, 32), {bits}L)"]


def _is_marked(h: str, bits: int) -> str:
    """SQL for whether both bits of h are set in the bitmap b."""
    return " AND ".join(f"(shiftright(get(b, cast({bit} div 64 as int)), cast({bit} & 63 as int)) & 1L) = 1" for bit in _places(h, bits))


def _bitmap(items: DataFrame) -> tuple[DataFrame, int]:
    """One row with an array of integers whose bits mark the benchmark's shingles, and its number of bits.

    Each shingle is marked by itself and together with the size of its item.
    """
    shingles = items.select("size", F.explode("item_shingles").alias("shingle"))
    bits = min(_MOST_BITS, 1 << max(6, (2 * _BITS_PER_SHINGLE * shingles.count()).bit_length()))
    marks = shingles.select(F.explode(F.array("shingle", F.xxhash64("shingle", "size"))).alias("h"))
    places = F.array(*map(F.expr, _places("h", bits)))
    marked = marks.select(F.explode(places).alias("bit")).groupBy(F.shiftright("bit", 6).alias("id")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("marks")
    )
    all_words = items.sparkSession.range(bits // 64).join(marked, "id", "left").select("id", F.coalesce("marks", F.lit(0)).alias("marks"))
    return all_words.agg(F.sort_array(F.collect_list(F.struct("id", "marks"))).getField("marks").alias("bitmap")), bits


def _tiles(docs: DataFrame, bitmap: DataFrame, bits: int, longest: int, shortest: int) -> DataFrame:
    """Stretches of documents with enough shingles of the benchmark for its shortest item: `start`, and 2 * longest `shingles`."""
    is_marked = _is_marked("h", bits)
    # Of a window with LEAST_SHARED of its shingles marked, every few ones have a marked one too: most texts end here.
    step = max(k for k in range(1, shortest + 1) if shortest // k > (1 - LEAST_SHARED) * shortest or k == 1)
    run = ", ".join(f"get(w, i + {k})" for k in range(SHINGLE_WORDS))
    some = f"transform(sequence(0, greatest(size(w) - {SHINGLE_WORDS}, 0), {step}), i -> xxhash64({run}))"
    rows = docs.select("doc_id", words_of(F.col("text")).alias("words"), bitmap.scalar().alias("bitmap"))
    rows = rows.where(F.expr(bound("w", "words", bound("b", "bitmap", f"exists({some}, h -> {is_marked})"))))
    rows = rows.select("doc_id", "bitmap", shingle_hashes("words").alias("all_shingles"))
    # The generated id also keeps the optimizer from working out the columns below it twice, once for a filter.
    rows = rows.select(
        F.monotonically_increasing_id().alias("document"), "doc_id", "all_shingles",
        F.expr(bound("b", "bitmap", f"transform(all_shingles, h -> if({is_marked}, 1, 0))")).alias("all_marked"),
    )
    # A window starts in the tile of its first marked shingle or, if it starts before that, in the tile before.
    places = "filter(transform(all_marked, (m, i) -> if(m = 1, i, -1)), i -> i >= 0)"
    tiles = f"array_distinct(flatten(transform({places}, i -> array(i div {longest}, greatest(i div {longest} - 1, 0L)))))"
    stretch = [F.expr(f"slice({name}, cast(tile * {longest} + 1 as int), {2 * longest})") for name in ("all_shingles", "all_marked")]
    return rows.withColumn("tile", F.explode(F.expr(tiles))).select(
        "document", "doc_id", (F.col("tile") * longest).alias("start"), stretch[0].alias("shingles"), stretch[1].alias("marked")
    ).where(F.expr(f"aggregate(marked, 0, (n, m) -> n + m) >= {LEAST_SHARED * shortest}"))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id, similarity and first_word (of the matching window) for each item found in a document."""
    items = _items(benchmark)
    sizes = [row["size"] for row in items.select("size").distinct().collect()]
    longest, shortest = max(sizes, default=1), min(sizes, default=1)
    bitmap, bits = _bitmap(items)
    tiles = _tiles(docs, bitmap, bits, longest, shortest).withColumn("counts", _running_counts("shingles"))
    sized = F.explode(F.lit(sorted(sizes)) if sizes else F.array().cast("array<int>"))
    of_size = f"transform(shingles, (h, i) -> if(get(marked, i) = 1 AND {_is_marked('xxhash64(h, size)', bits)}, 1, 0))"
    tiles = tiles.select("*", sized.alias("size"), bitmap.scalar().alias("bitmap")).select(
        "document", "doc_id", "start", "size", "shingles", "counts", F.expr(bound("b", "bitmap", of_size)).alias("marked")
    ).where(F.expr(f"aggregate(marked, 0, (n, m) -> n + m) >= {LEAST_SHARED}D * size"))
    tiles = tiles.withColumn("hits", F.expr("aggregate(marked, array(0), (sums, m) -> array_append(sums, element_at(sums, -1) + m))"))
    enough = f"i + size <= size(marked) AND get(n, i + size) - get(n, i) >= {LEAST_SHARED}D * size"
    starts = bound("n", "hits", f"filter(sequence(0, {longest - 1}), i -> {enough})")
    placed = f"transform({starts}, at -> struct(at, {_fingerprint('at', 'at + size', 'size')} AS fingerprint))"
    windows = tiles.select("document", "doc_id", "start", "size", "shingles", F.expr(f"inline({placed})"))
    windows = windows.withColumn("window", F.expr("slice(shingles, at + 1, size)")).drop("shingles")
    keys = ["size", "block", "value"]
    indexed = items.select("item_id", "size", "item_counted", "item_fingerprint", F.inline(_blocks(F.col("item_fingerprint"))))
    near = windows.select("*", F.inline(_blocks(F.col("fingerprint")))).join(indexed, keys)
    near = near.withColumn("differing", F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint")))
    near = near.where((F.bit_count("differing") <= RADIUS) & (_first_equal_block("differing") == F.col("block")))
    shared = F.size(F.array_intersect(F.expr(_counted("window")), F.col("item_counted")))
    similar = near.withColumn("similarity", shared / (2 * F.col("size") - shared))
    best = F.max(F.struct("similarity", (-(F.col("start") + F.col("at"))).alias("before")))
    return similar.where(F.col("similarity") >= THRESHOLD).groupBy("document", "doc_id", "item_id").agg(best.alias("best")).select(
        "doc_id", "item_id", F.col("best.similarity").alias("similarity"), (-F.col("best.before")).alias("first_word")
    )


def drop_leaking(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with their columns, in which no benchmark item was found."""
    keyed = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64("text").alias("doc_id"), "text")
    leaking = find_leaks(keyed.dropDuplicates(["doc_id"]), benchmark).select("doc_id").distinct()
    return keyed.join(leaking, "doc_id", "left_anti").select("row.*")
