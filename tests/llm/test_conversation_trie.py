"""Prefix trees of conversations against a plain tree in memory. All turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from paywatch.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, depth string"


def expected(conversations):
    members, children = defaultdict(list), defaultdict(list)
    for conv in sorted(conversations):
        for depth in range(len(conversations[conv]) + 1):
            members[tuple(conversations[conv][:depth])].append(conv)
    for opening in members:
        if opening:
            children[opening[:-1]].append(opening)
    below, rows = {}, []
    for opening in sorted(members, key=len, reverse=True):
        convs = members[opening]
        leaves = sum(below[child][0] for child in children[opening]) or 1
        saved = (len(convs) - 1) * (len(opening[-1][1]) if opening else 0) + sum(below[child][1] for child in children[opening])
        below[opening] = leaves, saved
        ends = ",".join(str(conv) for conv in convs if len(conversations[conv]) == len(opening))
        rows.append((convs[0], len(opening), members[opening[:-1]][0] if opening else None, len(convs), len(children[opening]), leaves,
                     saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows)


def tree(spark, conversations, **options):
    turns = [(conv, i, role, text, "own", "own") for conv, said in conversations.items() for i, (role, text) in enumerate(said)]
    ids = spark.createDataFrame([(conv,) for conv in conversations], "conv_id long")
    return sorted(map(tuple, conversation_trie(spark.createDataFrame(turns, SCHEMA), ids, **options).collect()))


@pytest.mark.parametrize("block_turns", [1, 3, 4])
def test_equals_a_plain_tree(spark, block_turns):
    rng = random.Random(7)
    conversations = {i * 3: [(rng.choice("ua"), rng.choice(["", "hi", "longer", "é🙂"])) for _ in range(rng.randrange(6))] for i in range(80)}
    shared = [("u", f"turn {i}") for i in range(11)]
    # Openings that part at the first, a middle and the last turn of a block, and one that only stops earlier.
    for conv, length in enumerate([11, 11, 4, 5, 8, 9, 0]):
        conversations[1000 + conv] = shared[:length] + [("a", f"end {conv % 3}")] * (conv % 2)
    conversations |= {9000 + i: shared for i in range(40)}
    assert tree(spark, conversations, block_turns=block_turns) == expected(conversations)


def test_ends_of_many_equal_conversations_are_digested_in_order(spark):
    conversations = {i * 1500: [("u", "same")] for i in range(60)}
    assert tree(spark, conversations) == expected(conversations)


def test_odd_turns(spark):
    rows = [(1, None, None, None), (1, 2, "u", "x"), (1, 2, "u", "x"), (2, 0, "", ""), (2, 1, "u", "x"), (None, 1, "u", "left out")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    want = expected({1: [("", ""), ("u", "x"), ("u", "x")], 2: [("", ""), ("u", "x")]})
    assert sorted(map(tuple, conversation_trie(turns).collect())) == want
    assert conversation_trie(turns.filter("false")).count() == 0
