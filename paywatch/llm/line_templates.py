"""Drop lines that recur across documents, allowing for variable fields.

Lines are parsed by a tree of fixed depth, as log templates are: the first level is the number of tokens, the next
ones the leading tokens, where a token with a digit counts as a variable field. At a leaf, the template has the token
that is common at each position, and a variable field where none is. A line follows its leaf's template if most of
its tokens are the template's.

A template recurs if it turns up in many documents of different origin. Copies of one document share all their lines
without any of them being boilerplate, so near-duplicates count as one origin, however many there are.

Lines also recur word for word. The longer a line, the less likely is it the same by chance, so the number of origins
needed falls with its length: from many for a single word to two for a long passage. Where fewer than LEAST_ORIGINS
have a line, two of them must be unrelated: all such lines that they share make up less than RELATED_SHARE of the shorter
one. Else they are versions of one text, which keeps the line. A notice of several paragraphs thus goes as a whole.

Defined results: NULL texts stay NULL and empty ones empty; blank lines stay; a document
that has only recurring lines keeps them all, so no document is emptied; all other columns and repeated rows stay.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paywatch.llm import near_duplicates
from paywatch.llm.listed import listed, maybe_listed
from paywatch.llm.written import written

#: Tokens of a line that is parsed; shorter ones recur word for word only.
LEAST_TOKENS = 3
LEADING_TOKENS = 3
VARIABLE = b"<*>"
#: A template's token at a position is one that this share of the leaf's lines has there.
COMMON_SHARE = 0.3
#: Share of a line's tokens that must be the template's.
SIMILARITY = 0.6
#: Origins that a recurring template has at least.
LEAST_ORIGINS = 10
#: Origins that a line repeated word for word has at least: this number divided by its tokens, but two.
ORIGINS_OF_ONE_TOKEN = 40
#: Share of the shorter text's tokens that two versions of one text have in common, at least.
RELATED_SHARE = 0.5
#: Texts whose lines a worker holds at once.
PARSED_TOGETHER = 500

_LINE_BREAK = "\n"
_DIGIT = re.compile(rb"\d")


def _content_key(text: Column) -> Column:
    """Names a text by two independent hashes and its length."""
    return F.struct(F.xxhash64(text).alias("a"), F.hash(text).alias("b"), F.length(text).alias("n"))


def _tokens(line: bytes) -> list[bytes]:
    """The line cut at white space. Other white space than blanks at an end, such as a carriage return, has an empty token beside it."""
    line = line.strip(b" ")
    tokens = line.split()
    if line[:1].isspace():
        tokens.insert(0, b"")
    if line[-1:].isspace():
        tokens.append(b"")
    return tokens


def _leaf(tokens: list[bytes]) -> int | None:
    """A hash of the number of tokens and the leading ones; None for short lines."""
    if len(tokens) < LEAST_TOKENS:
        return None
    leading = tokens[:LEADING_TOKENS]
    if _DIGIT.search(b"".join(leading)):
        leading = [VARIABLE if _DIGIT.search(token) else token for token in leading]
    return xxhash.xxh3_64_intdigest(b" ".join(leading), len(tokens))


def _parsed(contents: DataFrame) -> DataFrame:
    """content, tokens (their number) and lines of each text; a line that is not blank has its number, its number of
    tokens, its leaf (NULL for short lines) and its wording (a hash of all tokens)."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, PARSED_TOGETHER) for whole in batches for at in range(0, whole.num_rows, PARSED_TOGETHER)):
            ends, totals = [0], []
            numbers, sizes, leaves, wordings = [], [], [], []
            for text in batch.column("text"):
                total = 0
                for number, line in enumerate(text.as_py().split(_LINE_BREAK.encode())):
                    if line and not line.isspace():
                        tokens = _tokens(line)
                        total += len(tokens)
                        numbers.append(number)
                        sizes.append(len(tokens))
                        leaves.append(_leaf(tokens))
                        wordings.append(xxhash.xxh3_64_intdigest(b" ".join(tokens)))
                ends.append(len(numbers))
                totals.append(total)
            hashes = (pa.array(x, pa.uint64()).view(pa.int64()) for x in (leaves, wordings))
            lines = pa.StructArray.from_arrays(
                [pa.array(numbers, pa.int32()), pa.array(sizes, pa.int32()), *hashes], ["at", "size", "leaf", "wording"]
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column("content"), pa.array(totals, pa.int32()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), lines)],
                ["content", "tokens", "lines"],
            )

    return contents.select("content", F.col("text").cast("binary").alias("text")).mapInArrow(
        parse, "content struct<a: long, b: int, n: int>, tokens int, lines array<struct<at: int, size: int, leaf: long, wording: long>>"
    )


def _leaves(lines: DataFrame) -> DataFrame:
    """content, leaf, needed (origins) and length (tokens) of each line, once by its template's leaf and once by its wording."""
    by_wording = F.greatest(F.lit(2), F.ceil(ORIGINS_OF_ONE_TOKEN / F.col("size")).cast("int"))
    both = F.array(
        F.struct("leaf", F.lit(LEAST_ORIGINS).alias("needed")), F.struct(F.col("wording").alias("leaf"), by_wording.alias("needed"))
    )
    each = lines.select("content", F.col("size").alias("length"), F.explode(both).alias("x"))
    return each.select("content", "x.leaf", "x.needed", "length").where("leaf IS NOT NULL")


def _recurring(contents: DataFrame, parsed: DataFrame, leaves: DataFrame) -> DataFrame:
    """leaf of the lines that documents of enough different origins have, from `_parsed` and `_leaves`."""
    spread = leaves.groupBy("leaf", "needed").agg(F.count("*").alias("n"), F.min("content.a").alias("low"), F.max("content.a").alias("high"))
    common = written(spread.where("n >= needed AND low < high").select("leaf"), "common-leaves")
    held = written(listed(leaves, common, "leaf").distinct(), "documents-of-leaves")
    # Only documents with a common line, and few others, are compared with each other.
    compared = maybe_listed(contents, written(held.select("content").distinct(), "documents-with-common-lines"), "content")
    origins = written(near_duplicates.origins(compared), "origins")
    found = held.join(origins, "content").select("leaf", "needed", "length", "origin").distinct()
    counts = found.groupBy("leaf", "needed").agg(F.count("*").alias("origins")).where("origins >= needed").select("leaf", "origins")
    counts = written(counts, "origins-of-leaves")
    few = found.join(counts.where(F.col("origins") < LEAST_ORIGINS), "leaf").groupBy("leaf", "length").agg(
        F.sort_array(F.collect_set("origin")).alias("of")
    )
    pairs = few.select("leaf", "length", F.posexplode("of").alias("at", "one"), "of").select(
        "leaf", "length", "one", F.explode(F.expr("slice(of, at + 2, size(of))")).alias("other")
    )
    pairs = written(pairs, "origins-with-a-common-line")
    sizes = written(parsed.select("content", "tokens").join(origins, "content").groupBy("origin").agg(F.min("tokens").alias("tokens")), "sizes-of-origins")
    shared = pairs.groupBy("one", "other").agg(F.sum("length").alias("shared"))
    shared = shared.join(sizes.toDF("one", "of_one"), "one").join(sizes.toDF("other", "of_other"), "other")
    unrelated = shared.where(F.col("shared") < RELATED_SHARE * F.least("of_one", "of_other")).select("one", "other")
    apart = pairs.join(unrelated, ["one", "other"], "left_semi").select("leaf").distinct()
    return counts.where(F.col("origins") >= LEAST_ORIGINS).select("leaf").unionByName(apart)


def _wordings(contents: DataFrame, lines: DataFrame) -> DataFrame:
    """leaf, wording, n (lines) and tokens of each wording among the lines; its tokens are read from one document."""
    counts = lines.groupBy("leaf", "wording").agg(F.count("*").alias("n"), F.min(F.struct("content", "at")).alias("first"))
    counts = written(counts.select("leaf", "wording", "n", "first.content", "first.at"), "wordings")
    texts = listed(contents, written(counts.select("content").distinct(), "documents-of-wordings"), "content").dropDuplicates(["content"])
    line = F.get(F.split("text", _LINE_BREAK), F.col("at"))
    return counts.join(texts, "content").select("leaf", "wording", "n", F.split(F.trim(line), r"\s+").alias("tokens"))


def _templates(wordings: DataFrame) -> DataFrame:
    """leaf and template: its common token at each position, or NULL for a variable field."""
    tokens = wordings.select("leaf", "n", F.posexplode("tokens").alias("position", "token"))
    counts = tokens.groupBy("leaf", "position", "token").agg(F.sum("n").alias("n"))
    common = counts.groupBy("leaf", "position").agg(F.max(F.struct("n", "token")).alias("most"), F.sum("n").alias("all"))
    field = F.when(F.col("most.n") >= COMMON_SHARE * F.col("all"), F.col("most.token"))
    return common.groupBy("leaf").agg(F.sort_array(F.collect_list(F.struct("position", field.alias("token")))).alias("fields")).select(
        "leaf", F.col("fields.token").alias("template")
    )


def recurring_lines(docs: DataFrame) -> DataFrame:
    """content (key of a text) and dropped: the numbers of its lines that follow a recurring template."""
    contents = docs.where(F.col("text").isNotNull()).select(_content_key(F.col("text")).alias("content"), "text")
    parsed = written(_parsed(contents), "parsed-lines")
    lines = parsed.select("content", F.explode("lines").alias("line")).select("content", "line.*")
    recurring = written(_recurring(contents, parsed, _leaves(lines)), "recurring-leaves")
    # Whether a line follows its template depends on its wording alone.
    wordings = written(_wordings(contents, listed(lines, recurring, "leaf")), "wordings-of-recurring-leaves")
    same = F.expr("size(filter(zip_with(tokens, template, (own, common) -> own = common), x -> x))")
    follow = wordings.join(_templates(wordings), "leaf").where(same >= SIMILARITY * F.size("tokens")).select("wording")
    dropped = written(follow.unionByName(recurring.select(F.col("leaf").alias("wording"))).distinct(), "dropped-wordings")
    return listed(lines, dropped, "wording").groupBy("content").agg(F.collect_set("at").alias("dropped"))


def drop_recurring_lines(docs: DataFrame) -> DataFrame:
    """The documents with their columns, without the recurring lines of their texts; n_chars, if there, is kept true."""
    keyed = docs.select(F.struct(*docs.columns).alias("row"), _content_key(F.col("text")).alias("content"))
    found = keyed.join(recurring_lines(docs), "content", "left")
    kept = F.expr(f"filter(split(row.text, '{_LINE_BREAK!r}'), (line, i) -> NOT array_contains(dropped, i))".replace("''", "'"))
    text = F.when(F.col("dropped").isNull() | (F.size(kept) == 0), F.col("row.text")).otherwise(F.array_join(kept, _LINE_BREAK))
    found = found.select("row", text.alias("new_text"))
    columns = {name: F.col("row").getField(name) for name in docs.columns} | {"text": F.col("new_text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(
            F.col("new_text") == F.col("row.text"), F.col("row.n_chars")
        ).otherwise(F.length("new_text")).cast(docs.schema["n_chars"].dataType)
    return found.select(*(column.alias(name) for name, column in columns.items()))
