"""Byte-level BPE: encode texts to token ids by a table of merge ranks, and decode ids to bytes.

Each match of the split pattern is encoded on its own. Within a match, a segment tree over the byte positions
holds the rank of the pair that starts at each live token; its root is the leftmost pair of lowest rank. A merge
changes three leaves (the token, its left neighbour and the token it absorbs), so a match of n bytes takes
O(n log n), however long it is. Short matches are merged side by side in arrays, each with its own tree. Matches
recur, so each Python worker remembers the ids of recent ones while it serves the same job. The codec is a broadcast,
which Spark takes from the worker when other work comes; a codec held by the module would stay as long as the worker.

Defined results: a NULL text is encoded as an empty one (no tokens); repeated rows give repeated results; only
the id and text columns are read, so other columns of the input cannot clash with the result's.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
#: Distinct matches that a worker remembers; beyond that it starts anew.
REMEMBERED = 400_000
#: Characters whose ids and decoded text a worker hands over at once, about.
OUTPUT_CHARS = 2_000_000
_NO_PAIR = 1 << 62
#: Matches of up to so many bytes are merged side by side in arrays; texts taken together for that.
_SHORT = (8, 16, 32)
_TOGETHER = 256


def merge_ranks(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one match: merge the leftmost pair of lowest rank until no pair has a rank."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    leaves = 1 << (n - 1).bit_length()
    tree = [_NO_PAIR] * (2 * leaves)
    following, before = list(range(1, n + 2)), list(range(-1, n))
    rank = ranks.get
    for i in range(n - 1):
        found = rank(piece[i : i + 2])
        if found is not None:
            tree[leaves + i] = found * leaves + i
    for node in range(leaves - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right

    def put(i: int, value: int) -> None:
        node = leaves + i
        tree[node] = value
        while node > 1:
            other = tree[node ^ 1]
            if other < value:
                value = other
            node >>= 1
            if tree[node] == value:
                return
            tree[node] = value

    def pair_at(i: int) -> int:
        middle = following[i]
        if middle >= n:
            return _NO_PAIR
        found = rank(piece[i : following[middle]])
        return _NO_PAIR if found is None else found * leaves + i

    while tree[1] < _NO_PAIR:
        i = tree[1] % leaves
        absorbed = following[i]
        following[i] = after = following[absorbed]
        before[after] = i
        put(absorbed, _NO_PAIR)
        put(i, pair_at(i))
        if before[i] >= 0:
            put(before[i], pair_at(before[i]))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : following[i]]])
        i = following[i]
    return ids


class _PairTable:
    """Rank of the token that two adjacent tokens merge into, for arrays of token ids."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        found = {
            (ranks[token[:cut]] << 32) | ranks[token[cut:]]: rank
            for token, rank in ranks.items() for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        }
        self.keys = np.array(sorted(found), dtype=np.int64)
        self.merged = np.array([found[key] for key in self.keys.tolist()], dtype=np.int64)

    def leaf_values(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, leaves: int) -> np.ndarray:
        keys = (left << 32) | right
        place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        known = (self.keys[place] == keys) & (left >= 0) & (right >= 0)
        return np.where(known, self.merged[place] * leaves + at, _NO_PAIR)


def merge_many(pieces: list[bytes], byte_ids: np.ndarray, pairs: _PairTable, leaves: int) -> list[bytes]:
    """merge_ranks for many matches of at most `leaves` bytes at once, one row of arrays for each: ids as bytes."""
    count = len(pieces)
    sizes = np.fromiter(map(len, pieces), dtype=np.int64, count=count)
    inside = np.arange(leaves + 1) < sizes[:, None]
    ids = np.full((count, leaves + 1), -1, dtype=np.int64)
    ids[inside] = byte_ids[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
    following = np.tile(np.arange(1, leaves + 2), (count, 1))
    before = np.tile(np.arange(-1, leaves), (count, 1))
    tree = np.full((count, 2 * leaves), _NO_PAIR, dtype=np.int64)
    tree[:, leaves:] = pairs.leaf_values(ids[:, :-1], ids[:, 1:], np.arange(leaves), leaves)
    for node in range(leaves - 1, 0, -1):
        tree[:, node] = np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1])

    def put(rows: np.ndarray, at: np.ndarray, values: np.ndarray | int) -> None:
        node = leaves + at
        tree[rows, node] = values
        while node[0] > 1:
            node = node >> 1
            tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])

    rows = np.arange(count)
    while len(rows := rows[tree[rows, 1] < _NO_PAIR]):
        token, at = np.divmod(tree[rows, 1], leaves)
        absorbed = following[rows, at]
        after = following[rows, absorbed]
        following[rows, at], before[rows, after], ids[rows, at] = after, at, token
        inside[rows, absorbed] = False
        put(rows, absorbed, _NO_PAIR)
        put(rows, at, pairs.leaf_values(token, ids[rows, after], at, leaves))
        left = before[rows, at]
        has_left = left >= 0
        if has_left.any():
            rows_left, left = rows[has_left], left[has_left]
            put(rows_left, left, pairs.leaf_values(ids[rows_left, left], token[has_left], left, leaves))
    packed = ids[inside].astype("<u4").tobytes()
    ends = np.cumsum(inside.sum(1)) * 4
    return [packed[start:end] for start, end in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]


class ByteBPE:
    """Encoder and decoder over one rank file, given as its bytes."""

    def __init__(self, rank_file: bytes) -> None:
        pairs = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self._byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        self._pairs = _PairTable(self.ranks)
        self._split = regex.compile(PATTERN).findall
        self._ids: dict[str, bytes] = {}

    def _learn(self, matches: set[str]) -> None:
        """Remember the ids of matches: known tokens directly, short ones together, long ones one by one."""
        by_size: dict[int, list[str]] = {size: [] for size in _SHORT}
        for match in matches:
            piece = match.encode()
            if piece in self.ranks:
                self._ids[match] = np.array([self.ranks[piece]], dtype="<u4").tobytes()
            elif len(piece) <= _SHORT[-1]:
                by_size[next(size for size in _SHORT if len(piece) <= size)].append(match)
            else:
                self._ids[match] = np.array(merge_ranks(piece, self.ranks), dtype="<u4").tobytes()
        for size, group in by_size.items():
            if group:
                ids = merge_many([match.encode() for match in group], self._byte_ids, self._pairs, size)
                self._ids.update(zip(group, ids, strict=True))

    def encode_all(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        texts = iter(texts)
        while chunk := [self._split(text) for text in islice(texts, _TOGETHER)]:
            if len(self._ids) > REMEMBERED:
                self._ids.clear()
            self._learn(set().union(*chunk).difference(self._ids))
            for matches in chunk:
                yield np.frombuffer(b"".join(map(self._ids.__getitem__, matches)), dtype="<u4")

    def encode(self, text: str) -> np.ndarray:
        return next(self.encode_all([text]))

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def read_rank_file(folder: str | None = None) -> bytes:
    """The rank file's bytes, from `folder` or the folder that TOKENIZER_DIR names. Tasks get these bytes, not the path."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), "rb") as file:
        return file.read()


def _parts(batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """The batch in pieces of about OUTPUT_CHARS characters; a text stays whole."""
    part = (batch["text"].str.len().cumsum() // OUTPUT_CHARS).astype("int64")
    for _, rows in batch.groupby(part, sort=False):
        yield rows


def encode_documents(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """doc_id, n_tokens, token_ids, and the text that the ids decode to."""
    shared = docs.sparkSession.sparkContext.broadcast(ByteBPE(rank_file))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = shared.value
        for batch in batches:
            for part in _parts(batch):
                ids = list(codec.encode_all(part["text"]))
                yield pd.DataFrame({
                    "doc_id": part["doc_id"],
                    "n_tokens": [len(x) for x in ids],
                    "token_ids": [x.astype("int32") for x in ids],
                    "decoded": [codec.decode(x).decode() for x in ids],
                })

    return _id_and_text(docs).mapInPandas(encode, "doc_id long, n_tokens long, token_ids array<int>, decoded string")


def digest_documents(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """doc_id, n_tokens, and SHA-256 of the ids (as little-endian 32-bit integers) and of the bytes they decode to.

    Same encoding as encode_documents, for comparing corpora without moving their tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ByteBPE(rank_file))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = shared.value
        for batch in batches:
            rows = []
            for ids in codec.encode_all(batch["text"]):
                rows.append((len(ids), hashlib.sha256(ids).hexdigest(), hashlib.sha256(codec.decode(ids)).hexdigest()))
            out = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    return _id_and_text(docs).mapInPandas(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
