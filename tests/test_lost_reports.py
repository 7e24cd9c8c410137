"""Matching of attempts and reports that lost their token.

All orders, tokens and amounts are made up for the tests.
"""

import random
from decimal import Decimal

from paywatch.operators.nearest_pairs import nearest_pairs
from paywatch.plans.lost_reports import recover_lost_reports
from tests.test_edge_cases import T0, dt, report_row, sources, txn


def greedy(left, right, reach):
    gaps = {}
    for i, key, at in left:
        for j, other, when in right:
            if key is not None and key == other and abs(at - when) <= reach:
                gaps[i, j] = min(abs(at - when), gaps.get((i, j), reach))
    lefts, rights, pairs = set(), set(), []
    for gap, i, j in sorted((gap, i, j) for (i, j), gap in gaps.items()):
        if i not in lefts and j not in rights:
            lefts.add(i)
            rights.add(j)
            pairs.append((i, j, gap))
    return sorted(pairs)


def test_equals_taking_the_closest_pair_first(spark):
    rng = random.Random(5)
    # Crowded times with ties, keys of different size, and right ids with several events.
    left = [(i, rng.choice([1, 1, 2, None]), rng.randrange(300)) for i in range(70)]
    right = [(f"t{rng.randrange(45)}", rng.choice([1, 1, 2, None]), rng.randrange(300)) for _ in range(70)]
    got = nearest_pairs(spark.createDataFrame(left, "id long, key int, at long"), spark.createDataFrame(right, "id string, key int, at long"), 20)
    assert sorted(map(tuple, got.select("left_id", "right_id", "gap").collect())) == greedy(left, right, 20)


def test_attempts_and_tokens_appear_once(spark):
    def report(token, amount, minutes):
        return dict(report_row(token, "True"), Amount=Decimal(amount), CreatedAt=T0 + dt.timedelta(minutes=minutes))

    rows = [txn(1, 7, 50, True, txn_id=1), txn(2, 7, 50, True, minutes=4, token="unknown", txn_id=2), txn(3, 7, 50, True, token="known", txn_id=3),
            txn(4, 7, 50, True, ec="PayPal", txn_id=4), txn(5, 0, 70, True, txn_id=5), txn(6, 7, 9, True, txn_id=6)]
    src = sources(spark, [*rows, rows[0]], [report("known", 50, 0), report("a", 50, 3), report("a", 50, 3), report("b", 50, -9.5), report("c", 70, 11)])
    got = sorted(map(tuple, recover_lost_reports(src).collect()), key=str)
    # Token a is closest to attempt 2; attempt 1 is left with b.
    assert got == sorted([(1, 1, "b", 570.0), (2, 2, "a", 60.0), (5, 5, None, None), (6, 6, None, None), (None, None, "c", None)], key=str)
