"""Remove passages that occur more than once, byte by byte.

A byte goes if a string of PASSAGE bytes that covers it also starts anywhere else, in the same document or another.

Such strings are found in suffix arrays, split so that equal strings meet. In each window of PASSAGE bytes, the
half-length gram of the smallest hash is its anchor; equal windows have equal anchors. Windows with a common anchor
follow each other and make one stretch of text. Stretches whose anchor is unique in the corpus cannot repeat and are
left behind. The others meet by anchor, where their suffixes are sorted; a scan over neighbours finds the intervals
with a common prefix of PASSAGE bytes or more, that is each repeated string with all its occurrences. Repeated strings
that start at adjacent bytes extend one another and are reported as one run.

An anchor in very many places, such as a passage that a large part of all documents quote, is not sorted in one task:
its distinct stretches are cut into windows, and equal windows are counted by their MD5 across the cluster.

Defined results: a NULL text counts as empty; texts shorter than PASSAGE bytes stay whole; copies of a text of
PASSAGE bytes or more are removed whole, all of them; repeated rows are copies. Only doc_id and text are read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paywatch.llm.written import written

PASSAGE = 400
_GRAM = PASSAGE // 2
_CHOICES = PASSAGE - _GRAM + 1
_BASE = 0x9E3779B97F4A7C15
#: Texts up to this many bytes share one table of powers.
_KEPT_POWERS = 1 << 17
#: Stretches whose suffixes are sorted together, at least (whole anchors).
_TOGETHER = 500
#: Suffixes of a common anchor that a task holds at once, about; anchors with more are counted across the cluster.
SORTED_TOGETHER = 200_000
#: Texts, and bytes of stretches, that a worker hands over at once, about.
_TEXTS_AT_ONCE = 500
_BYTES_AT_ONCE = 8_000_000


@lru_cache(maxsize=2)
def _first_powers(base: int) -> np.ndarray:
    return _all_powers(base, _KEPT_POWERS)


def _all_powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, dtype=np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def _powers(base: int, n: int) -> np.ndarray:
    return _first_powers(base)[:n] if n <= _KEPT_POWERS else _all_powers(base, n)


def anchored_stretches(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, first window and number of windows of each run of windows with a common anchor."""
    n = len(data)
    if n < PASSAGE:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum((np.frombuffer(data, dtype=np.uint8).astype(np.uint64) + np.uint64(1)) * _powers(_BASE, n), out=sums[1:])
    grams = (sums[_GRAM:] - sums[:-_GRAM]) * _powers(pow(_BASE, -1, 1 << 64), n - _GRAM + 1)
    grams = (grams ^ (grams >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    grams ^= grams >> np.uint64(32)
    ranked = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    padded = np.full(-(-len(ranked) // _CHOICES) * _CHOICES, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[: len(ranked)] = ranked
    blocks = padded.reshape(-1, _CHOICES)
    from_start = np.minimum.accumulate(blocks, axis=1).ravel()
    to_end = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    windows = n - PASSAGE + 1
    smallest = np.minimum(to_end[:windows], from_start[_CHOICES - 1 : _CHOICES - 1 + windows])
    first = np.flatnonzero(np.concatenate([[True], smallest[1:] != smallest[:-1]]))
    anchors = grams[(smallest[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)]
    return anchors.view(np.int64), first, np.diff(np.append(first, windows))


def repeated_windows(stretches: list[bytes], occurrences: list[int], most: int = SORTED_TOGETHER) -> list[np.ndarray]:
    """For each distinct stretch, which of its windows also start elsewhere, the stretch's other occurrences included.

    Suffixes are sorted in parts by a hash of their first PASSAGE bytes, so that equal ones are in the same part and at
    most about `most` are held at once.
    """
    sizes = np.array([len(stretch) - PASSAGE + 1 for stretch in stretches])
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(stretches)), sizes).tolist()
    start = (np.arange(len(owner)) - np.repeat(ends - sizes, sizes)).tolist()
    repeated = np.repeat(np.array(occurrences) > 1, sizes)
    parts = len(owner) // most + 1

    def window(k: int) -> bytes:
        return stretches[owner[k]][start[k] : start[k] + PASSAGE]

    part = np.fromiter((hash(window(k)) % parts for k in range(len(owner))), np.int64, len(owner)) if parts > 1 else np.zeros(len(owner))
    for chosen in range(parts):
        suffixes = {k: window(k) for k in np.flatnonzero(part == chosen).tolist()}
        order = sorted(suffixes, key=suffixes.__getitem__)
        for i, j in zip(order, order[1:]):
            if suffixes[i] == suffixes[j]:
                repeated[i] = repeated[j] = True
    return np.split(repeated, ends[:-1])


def _text_key(text: Column) -> Column:
    return F.unhex(F.md5(text))


def find_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The anchored stretches of text_key and text (as bytes); those of many texts in one batch, since each batch has its cost."""
    for batch in batches:
        for at in range(0, batch.num_rows, _TEXTS_AT_ONCE):
            part = batch.slice(at, _TEXTS_AT_ONCE)
            found = [anchored_stretches(text.as_py()) for text in part.column("text")]
            owner = np.repeat(np.arange(len(found)), [len(anchors) for anchors, _, _ in found])
            anchors, first, windows = map(np.concatenate, zip(*found, strict=True))
            yield pa.RecordBatch.from_pydict({
                "text_key": part.column("text_key").take(pa.array(owner)), "anchor": anchors, "first": first, "windows": windows,
            })


def cut_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each stretch that is listed beside its text, in batches of about _BYTES_AT_ONCE."""
    for batch in batches:
        listed = batch.column("listed")
        places = listed.flatten()
        owner = np.repeat(np.arange(batch.num_rows), np.array(pc.list_value_length(listed), dtype=np.int64))
        first, windows = np.array(places.field("first")), np.array(places.field("windows"))
        ends = first + windows + PASSAGE - 1
        edges = (np.flatnonzero(np.diff(np.cumsum(ends - first) // _BYTES_AT_ONCE)) + 1).tolist()
        for low, high in zip([0, *edges], [*edges, len(owner)], strict=True):
            texts = {k: batch.column("text")[k].as_py() for k in np.unique(owner[low:high]).tolist()}
            spans = zip(owner[low:high].tolist(), first[low:high].tolist(), ends[low:high].tolist(), strict=True)
            part = places.slice(low, high - low)
            yield pa.RecordBatch.from_pydict({
                "text_key": batch.column("text_key").take(pa.array(owner[low:high])),
                "anchor": part.field("anchor"), "hot": part.field("hot"), "first": part.field("first"),
                "stretch": pa.array([texts[k][start:end] for k, start, end in spans], pa.binary()),
            })


def _stretches(texts: DataFrame) -> DataFrame:
    return texts.select("text_key", F.col("text").cast("binary").alias("text")).mapInArrow(
        find_stretches, "text_key binary, anchor long, first long, windows long"
    )


def _cut(rows: DataFrame) -> DataFrame:
    return rows.select("text_key", F.col("text").cast("binary").alias("text"), "listed").mapInArrow(
        cut_stretches, "text_key binary, anchor long, hot boolean, first long, stretch binary"
    )


def _covered(stretches: DataFrame) -> DataFrame:
    """start and end of covered bytes, from stretches that come sorted by anchor."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: dict[bytes, list[tuple[bytes, int]]] = {}
        last = None
        for batch in batches:
            for key, anchor, first, stretch in batch.itertuples(index=False):
                if len(waiting) >= _TOGETHER and anchor != last:
                    yield _runs(waiting)
                    waiting = {}
                waiting.setdefault(stretch, []).append((key, first))
                last = anchor
        if waiting:
            yield _runs(waiting)

    return stretches.mapInPandas(scan, "text_key binary, start long, end long")


def _runs(places: dict[bytes, list[tuple[bytes, int]]]) -> pd.DataFrame:
    """Covered bytes at every place of every distinct stretch."""
    found = []
    for at, marks in zip(places.values(), repeated_windows(list(places), [len(at) for at in places.values()])):
        edges = np.flatnonzero(np.diff(np.concatenate([[0], marks.view(np.int8), [0]])))
        runs = list(zip(edges[::2].tolist(), edges[1::2].tolist()))
        found += [(key, first + a, first + b - 1 + PASSAGE) for key, first in at for a, b in runs]
    return pd.DataFrame(found, columns=["text_key", "start", "end"])


def _covered_across(stretches: DataFrame) -> DataFrame:
    """start and end of covered bytes, like _covered, for anchors with any number of stretches."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, stretch, places in batch.itertuples(index=False):
                windows = [hashlib.md5(stretch[k : k + PASSAGE]).digest() for k in range(len(stretch) - PASSAGE + 1)]
                yield pd.DataFrame({"stretch_key": key, "at": range(len(windows)), "window": windows, "places": places})

    keyed = stretches.select("text_key", "first", F.unhex(F.md5("stretch")).alias("stretch_key"), "stretch")
    distinct = keyed.groupBy("stretch_key").agg(F.first("stretch").alias("stretch"), F.count("*").alias("places"))
    windows = written(distinct.select("stretch_key", "stretch", "places").mapInPandas(
        cut, "stretch_key binary, at long, window binary, places long"
    ), "windows")
    repeated = windows.groupBy("window").agg(F.sum("places").alias("n")).where("n > 1").select("window")
    # A stretch has no more windows than an anchor has places in one.
    marks = windows.join(repeated, "window", "left_semi").groupBy("stretch_key").agg(F.array_sort(F.collect_set("at")).alias("marks"))
    runs = marks.select("stretch_key", F.explode(F.expr(
        "arrays_zip(filter(marks, x -> NOT array_contains(marks, x - 1)), filter(marks, x -> NOT array_contains(marks, x + 1)))"
    )).alias("run")).select("stretch_key", F.col("run.0").alias("low"), F.col("run.1").alias("high"))
    return keyed.select("text_key", "first", "stretch_key").join(runs, "stretch_key").select(
        "text_key", (F.col("first") + F.col("low")).alias("start"), (F.col("first") + F.col("high") + PASSAGE).alias("end")
    )


def _removal(data: bytes, copies: int, covered: list | None) -> tuple[bytes, int]:
    """The bytes kept and the number of runs removed."""
    if copies > 1 and len(data) >= PASSAGE:
        return b"", 1
    kept, spans, end = [], 0, -1
    for span in sorted((x["start"], x["end"]) for x in (covered if covered is not None else [])):
        if span[0] > end:
            kept.append(data[max(end, 0) : span[0]])
            spans += 1
        end = max(end, span[1])
    return b"".join([*kept, data[max(end, 0) :]]), spans


def remove_repeated_passages(docs: DataFrame, most: int = SORTED_TOGETHER) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans (maximal removed runs), kept_sha256 and kept (the bytes left) of every document."""
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", _text_key(F.col("text")))
    texts = rows.groupBy("text_key").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_id"))
    found = written(_stretches(rows), "anchored-stretches")
    place = F.struct("text_key", "first")
    repeated = found.groupBy("anchor").agg(
        F.min(place).alias("low"), F.max(place).alias("high"), (F.sum("windows") > most).alias("hot")
    ).where("low <> high").select("anchor", "hot")
    listed = found.join(repeated, "anchor").groupBy("text_key").agg(
        F.collect_set(F.struct("anchor", "hot", "first", "windows")).alias("listed")
    ).join(texts, "text_key")
    one_of_each = rows.join(listed, "text_key").where(F.col("doc_id").eqNullSafe(F.col("first_id"))).select("text_key", "text", "listed")
    # Repeated rows go while texts are together by key, so that no stretch is shuffled for it.
    stretches = written(_cut(one_of_each.dropDuplicates(["text_key"])), "stretches")
    sorted_together = stretches.where("NOT hot").select("text_key", "anchor", "first", "stretch")
    covered = _covered(sorted_together.repartition("anchor").sortWithinPartitions("anchor")).unionByName(
        _covered_across(stretches.where("hot"))
    )
    by_text = covered.groupBy("text_key").agg(F.collect_list(F.struct("start", "end")).alias("covered"))

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, text, copies, spans in zip(batch["doc_id"], batch["text"], batch["copies"], batch["covered"]):
                data = text.encode()
                kept, n_spans = _removal(data, copies, spans)
                out.append((doc_id, len(data), len(data) - len(kept), n_spans, hashlib.sha256(kept).hexdigest(), kept))
            yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    facts = texts.join(by_text, "text_key", "left").select("text_key", "copies", "covered").where("copies > 1 OR covered IS NOT NULL")
    joined = rows.join(facts, "text_key", "left").select("doc_id", "text", F.coalesce("copies", F.lit(1)).alias("copies"), "covered")
    return joined.mapInPandas(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )
