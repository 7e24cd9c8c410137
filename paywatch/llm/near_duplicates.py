"""Near-duplicate documents by BagMinHash signatures of weighted five-word shingles.

A text's shingles are a multiset. Each shingle has Poisson processes over discretised weights: one for the weights
0 to 1, 1 to 2, 2 to 4 and so on, whose points have a time, a weight and a signature component. A component is the
earliest point whose weight lies below the shingle's count; two texts agree in it with a probability equal to their
weighted Jaccard similarity. Later points are only drawn while they can still be the earliest.

Signatures are cut into bands. Texts that share a band are compared with two members of its bucket, the ones with the
smallest and the largest key, by the exact overlap of their multisets; links of THRESHOLD or more make classes. Buckets
whose members are not all of one class then are compared with further members, first those that share most bands with
others, such as an original among its edited copies. When that no longer settles half of what is open, an exact join
on the texts' rarest shingles finds the links left. So two texts that share a band are compared unless they are
linked already, and a group of near-duplicates takes work by its size, not its square. Exact copies are one text, and
only texts that share a band have their shingles stored.

Defined results: NULL texts count as empty; texts without five words have one shingle of all their words, and those
without words are alike only if they are equal; a class is named by its smallest doc_id (NULL if all are NULL).
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paywatch.llm.listed import listed
from paywatch.llm.written import written

SHINGLE_WORDS = 5
THRESHOLD = 0.8
#: Texts of similarity 0.8 share one of 25 bands of 5 components with probability 0.99995.
BANDS = 25
BAND_ROWS = 5
_SIGNATURE = BANDS * BAND_ROWS
#: Shingles of the texts whose signatures are drawn in common steps, about; it bounds a worker's memory.
SIGNED_TOGETHER = 200_000


def _mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _word_characters() -> np.ndarray:
    """For each code point, whether it is part of words."""
    found = np.zeros(sys.maxunicode + 1, dtype=bool)
    # Decoded at once: a string for each code point would take 90 MB.
    characters = np.arange(len(found), dtype="<u4").tobytes().decode("utf-32-le", "surrogatepass")
    for run in re.finditer(r"\w+", characters):
        found[run.start() : run.end()] = True
    return found


def _word_hashes(text: str) -> np.ndarray:
    """A hash of each word: the sum of hashes of its characters with their places in it."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    inside = np.zeros(len(codes) + 2, dtype=bool)
    inside[1:-1] = _word_characters()[codes]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    if not len(edges):
        return np.zeros(0, dtype=np.uint64)
    lengths = edges[1::2] - edges[::2]
    first = np.cumsum(lengths) - lengths
    characters = codes[inside[1:-1]].astype(np.uint64)
    places = np.arange(len(characters)) - np.repeat(first, lengths)
    return np.add.reduceat(_mix(characters + (places.astype(np.uint64) << np.uint64(32)) + np.uint64(1)), first)


def shingles(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of a text and how often each occurs."""
    hashes = _word_hashes(text)
    width = min(SHINGLE_WORDS, len(hashes))
    if not width:
        return hashes, np.zeros(0, dtype=np.int64)
    total = np.zeros(len(hashes) - width + 1, dtype=np.uint64)
    for k in range(width):
        total = _mix(total + hashes[k : len(hashes) - width + 1 + k])
    return np.unique(total, return_counts=True)


def signatures(found: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """A row for each text, given its elements and weights: each component's earliest time over their Poisson processes.

    The texts take their steps together; a text's row does not depend on the others.
    """
    earliest = np.full((len(found), _SIGNATURE), np.inf)
    if not found:
        return earliest
    elements, weights = (np.concatenate(x) for x in zip(*found, strict=True))
    owners = np.repeat(np.arange(len(found)), [len(x) for x, _ in found])
    seeds, low, size, limit, owner = [], [], [], [], []
    start, width, level = 0, 1, 1
    while (heavy := weights > start).any():
        seeds.append(_mix(elements[heavy] + np.uint64(level)))
        low.append(np.full(heavy.sum(), start))
        size.append(np.full(heavy.sum(), width))
        limit.append(weights[heavy])
        owner.append(owners[heavy])
        start, width, level = start + width, max(start + width, 1), level + 1
    if not seeds:
        return earliest
    seed, first, length, weight, text = map(np.concatenate, (seeds, low, size, limit, owner))
    time = np.zeros(len(seed))
    while len(seed):
        seed = _mix(seed + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(((seed >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / length
        open_texts = np.unique(text)
        latest = np.zeros(len(found))
        latest[open_texts] = earliest[open_texts].max(axis=1)
        ahead = time < latest[text]
        seed, first, length, weight, text, time = (x[ahead] for x in (seed, first, length, weight, text, time))
        place = _mix(seed)
        at = first + ((place >> np.uint64(32)) % length.astype(np.uint64)).astype(np.int64)
        counts = at < weight
        component = ((place & np.uint64(0xFFFFFFFF)) % np.uint64(_SIGNATURE)).astype(np.int64)
        np.minimum.at(earliest.reshape(-1), (text * _SIGNATURE + component)[counts], time[counts])
    return earliest


def signature(elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The signature of one text."""
    return signatures([(elements, weights)])[0]


def _band_keys(earliest: np.ndarray) -> np.ndarray:
    """The bands of each signature, a row for each text."""
    rows = earliest.view(np.uint64).reshape(-1, BANDS, BAND_ROWS)
    keys = np.arange(BANDS, dtype=np.uint64)
    for k in range(BAND_ROWS):
        keys = _mix(keys + rows[:, :, k])
    return keys.view(np.int64)


def _numbered(elements: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The multiset as a set of 32-bit hashes: the n-th occurrence of a shingle has its own hash."""
    occurrence = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return (_mix(np.repeat(elements, counts) + occurrence.astype(np.uint64)) >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _text_key(text: Column) -> Column:
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(_text_key(F.col("text")).alias("text_key"), F.coalesce("text", F.lit("")).alias("text"))


def _signed(texts: DataFrame) -> DataFrame:
    """text_key and bands of every text with words. Copies that one task reads are signed once."""

    def signed(keys: list[bytes], found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"text_key": keys, "bands": list(_band_keys(signatures(found)))})

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        keys: list[bytes] = []
        found: list[tuple[np.ndarray, np.ndarray]] = []
        n = 0
        for batch in batches:
            for k, key in enumerate(batch.column("text_key").to_pylist()):
                if key in seen:
                    continue
                seen.add(key)
                multiset = shingles(batch.column("text")[k].as_py())
                if len(multiset[0]):
                    keys.append(key)
                    found.append(multiset)
                    n += len(multiset[0])
                if n >= SIGNED_TOGETHER:
                    yield signed(keys, found)
                    keys, found, n = [], [], 0
        if keys:
            yield signed(keys, found)

    return texts.mapInArrow(sign, "text_key binary, bands array<long>")


def _shingle_sets(texts: DataFrame) -> DataFrame:
    """text_key and shingles (a set that stands for the multiset) of every distinct text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                sets = [_numbered(*shingles(text.as_py())) for text in part.column("text")]
                yield pa.RecordBatch.from_pydict({"text_key": part.column("text_key"), "shingles": sets})

    return texts.dropDuplicates(["text_key"]).mapInArrow(cut, "text_key binary, shingles array<int>")


def _ordered(one: str, other: str) -> list[Column]:
    return [F.least(one, other).alias("a"), F.greatest(one, other).alias("b")]


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs a and b (text keys, a < b) that are near-duplicates."""
    found = pairs.join(sets.toDF("a", "of_a"), "a").join(sets.toDF("b", "of_b"), "b")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return found.where(shared >= THRESHOLD * (F.size("of_a") + F.size("of_b") - shared)).select("a", "b")


def _open(members: DataFrame, roots: DataFrame) -> DataFrame:
    """text_key, band, root and n (bucket size) of members whose bucket has texts of more than one class."""
    rooted = members.select("text_key", "band").join(roots.toDF("text_key", "root"), "text_key", "left")
    rooted = rooted.withColumn("root", F.coalesce("root", "text_key"))
    mixed = rooted.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("n"))
    return rooted.join(mixed.where("low < high").select("band", "n"), "band").checkpoint()


def _sharing_rare_shingles(texts: DataFrame) -> DataFrame:
    """Pairs a and b that may be near-duplicates, none left out, from text_key, root and shingles; not those of one root.

    With shingles in a common order, rarest first, two near-duplicates share one among the first fifth of each. From
    the first one shared, as many must follow in both texts as their overlap needs.
    """
    items = texts.select("text_key", "root", F.size("shingles").alias("size"), F.explode("shingles").alias("item"))
    often = items.groupBy("item").agg(F.count("*").alias("n"))
    in_order = items.join(often, "item").groupBy("text_key", "root", "size").agg(
        F.sort_array(F.collect_list(F.struct("n", "item"))).alias("items")
    )
    first = F.slice("items", F.lit(1), (F.col("size") - F.ceil(THRESHOLD * F.col("size") - 1e-6) + 1).cast("int"))
    rare = in_order.select("text_key", "root", "size", F.posexplode(first).alias("at", "of")).where("of.n > 1").select(
        F.col("of.item").alias("item"), "text_key", "root", F.col("size") - F.col("at"), "size"
    )
    one, other = rare.toDF("item", "a", "root_a", "left_a", "size_a"), rare.toDF("item", "b", "root_b", "left_b", "size_b")
    needed = THRESHOLD / (1 + THRESHOLD) * (F.col("size_a") + F.col("size_b")) - 1e-6
    may_be = (F.col("a") < F.col("b")) & (F.col("root_a") != F.col("root_b")) & (F.least("left_a", "left_b") >= needed)
    return one.join(other, (one["item"] == other["item"]) & may_be).select("a", "b").distinct()


def _roots(texts: DataFrame) -> DataFrame:
    """node and root of every text that has near-duplicates, from text_key and text; repeated rows are one text."""
    signed = written(_signed(texts), "signatures")
    members = signed.select("text_key", F.explode("bands").alias("band"))
    buckets = members.groupBy("band").agg(F.min("text_key").alias("low"), F.max("text_key").alias("high")).where("low < high")
    placed = written(members.join(buckets, "band").distinct(), "shared-bands")
    # Only texts that share a band are ever compared.
    compared = written(placed.select("text_key").distinct(), "compared-texts")
    sets = written(_shingle_sets(listed(texts, compared, "text_key")), "shingle-sets")
    ends = placed.select("text_key", F.explode(F.array("low", "high")).alias("end")).where("text_key <> end")
    links = written(_verified(written(ends.select(*_ordered("text_key", "end")).distinct(), "pairs"), sets), "links")
    roots = connected(links)
    left = _open(placed.where("text_key <> low AND text_key <> high").select("text_key", "band"), roots)
    n_left, n_before = left.count(), None
    while n_left:
        if n_before is None or n_left <= n_before / 2:
            reach = left.groupBy("text_key").agg(F.sum("n").alias("reach"))
            central = left.join(reach, "text_key").groupBy("band").agg(F.max(F.struct("reach", "text_key", "root")).alias("hub"))
            compared = left.join(central.select("band", F.col("hub.text_key").alias("hub"), F.col("hub.root").alias("hub_root")), "band")
            pairs = compared.where("root <> hub_root").select(*_ordered("text_key", "hub")).distinct()
            left = compared.where("text_key <> hub")
        else:
            open_texts = left.select("text_key", "root").distinct()
            pairs = _sharing_rare_shingles(sets.join(open_texts, "text_key").select("text_key", "root", "shingles"))
            left = left.limit(0)
        found = written(_verified(written(pairs, "pairs"), sets), "links")
        if not found.isEmpty():
            links = links.unionByName(found)
            roots = connected(links)
        left = _open(left, roots)
        n_left, n_before = left.count(), n_left
    return roots


def connected(links: DataFrame) -> DataFrame:
    """node and root (the smallest node of its component), for links given as columns a and b.

    Every node follows the smallest neighbour of its neighbours until nothing changes; roots are followed in turn, so
    the number of steps grows with the logarithm of a component's width.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).checkpoint()
    roots = both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("root")).checkpoint()
    while True:
        near = both.join(roots.toDF("b", "root"), "b").groupBy("a").agg(F.min("root").alias("near")).toDF("node", "near")
        lower = roots.join(near, "node").select("node", "root", F.least("root", "near").alias("next"))
        jump = lower.select("node", "next").toDF("next", "beyond")
        moved = lower.join(jump, "next", "left").select(
            "node", F.least("next", "beyond").alias("root"), (F.least("next", "beyond") < F.col("root")).alias("moved")
        ).checkpoint()
        roots = moved.select("node", "root")
        if moved.where("moved").isEmpty():
            return roots


def _classes(docs: DataFrame) -> DataFrame:
    """text_key, root (the text key that stands for its class) of every distinct text, and its smallest doc_id and copies."""
    texts = docs.groupBy(_text_key(F.col("text")).alias("text_key")).agg(F.min("doc_id").alias("doc_id"))
    roots = _roots(_keyed(docs))
    return texts.join(roots.toDF("text_key", "root"), "text_key", "left").withColumn("root", F.coalesce("root", "text_key"))


def origins(texts: DataFrame) -> DataFrame:
    """content and origin (equal for near-duplicates) of every distinct content, from content (any key) and text."""
    keyed = texts.select("content", _text_key(F.col("text")).alias("text_key")).distinct()
    roots = _roots(_keyed(texts)).toDF("text_key", "root")
    return keyed.join(roots, "text_key", "left").select("content", F.coalesce("root", "text_key").alias("origin"))


def find_near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id and class_id (the smallest doc_id among its near-duplicates, its own included) of every document."""
    classes = _classes(docs.select("doc_id", "text"))
    named = classes.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    by_text = classes.join(named, "root").select("text_key", "class_id")
    return docs.select("doc_id", _text_key(F.col("text")).alias("text_key")).join(by_text, "text_key").select("doc_id", "class_id")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents, with their columns, but of near-duplicates only the one with the smallest doc_id."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), _text_key(F.col("text")).alias("text_key"), "doc_id")
    classes = _classes(docs.select("doc_id", "text"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key"))
    chosen = classes.groupBy("root").agg(first.alias("first")).select("first.text_key", F.col("first.doc_id").alias("first_id"))
    same = rows.groupBy("text_key", "doc_id").agg(F.count("*").alias("repeats"))
    chosen = chosen.join(same, "text_key").where(F.col("doc_id").eqNullSafe(F.col("first_id"))).select("text_key", "first_id", "repeats")
    kept = rows.join(chosen, "text_key").where(F.col("doc_id").eqNullSafe(F.col("first_id")))
    repeated = kept.where("repeats > 1").dropDuplicates(["text_key"])
    return kept.where("repeats = 1").unionByName(repeated).select("row.*")
