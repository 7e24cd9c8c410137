"""Row-level operators against their brute-force DuckDB SQL (beside the
query code) on the odd tables: nulls, repeated rows and repeated keys."""

import pytest

from paywatch.plans import diagnostics as diag
from paywatch.plans import inspection as ins
from paywatch.sources.tables import PaymentSources
from tests.helpers import duck, rows_of, rows_of_duck, sql_file

ODD = "odd"
METHOD = """CASE WHEN lower(EcType) LIKE '%paypal%' THEN 'PayPal'
                 WHEN lower(EcType) LIKE '%applepay%' THEN 'Apple Pay' ELSE 'Credit Card' END"""


@pytest.fixture(scope="module")
def src(spark, root):
    return PaymentSources.from_parquet(spark, f"{root}/{ODD}")


@pytest.fixture(scope="module")
def con(root):
    c = duck(f"{root}/{ODD}")
    c.execute("CREATE VIEW ledger AS SELECT DISTINCT * FROM payment_transactions")
    return c


def _sorted(rows):
    return sorted(rows, key=repr)


CASES = {
    "reconcile_outcome": lambda src: ins.reconcile_outcome(src),
    "classify_method": lambda src: ins.classify_method(src),
    "identify_try_orders": lambda src: ins.identify_try_orders(src),
    "first_attempt_subscriptions": lambda src: ins.first_attempt_subscription_orders(src),
    "detect_modified_auth": lambda src: ins.detect_modified_auth(src),
    "detect_followup_capture": lambda src: ins.detect_followup_capture(src),
    "decline_reasons": lambda src: diag.decline_reasons(src),
    "unmatched_tokens": lambda src: diag.unmatched_tokens(src),
    "late_arrival_report": lambda src: diag.late_arrival_report(src.ledger),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_operator_matches_sql(src, con, name):
    got = _sorted(rows_of(CASES[name](src)))
    want = _sorted(rows_of_duck(con.sql(sql_file(name))))
    assert got == want


def test_busiest_orders(src, con):
    assert rows_of(diag.busiest_orders(src.ledger, 20)) == rows_of_duck(con.sql(sql_file("busiest_orders")))


def test_approx_orders_exact_for_small_groups(src, con):
    got = {(r[0], r[1], r[2]): (r[3], r[4]) for r in diag.approx_daily_orders(src.ledger).collect()}
    want = con.sql(f"""SELECT CAST(TransactionTime AS DATE), TransactionType, {METHOD}, count(DISTINCT txn_id),
        count(DISTINCT OrderID) FROM payment_transactions WHERE TransactionType IN (0, 7) AND Sum > 0
        GROUP BY 1, 2, 3""").fetchall()
    assert len(got) == len(want)
    for d, t, m, attempts, orders in want:
        a, approx = got[(d, t, m)]
        assert a == attempts
        if orders < 100:
            assert approx == orders
        else:
            assert abs(approx - orders) <= 0.05 * orders


def test_attempt_sessions_count_attempts(src, con):
    got = diag.attempt_sessions(src)
    total = got.agg({"attempts": "sum"}).collect()[0][0]
    want = con.sql("SELECT count(*) FROM ledger WHERE TransactionType IN (0, 7) AND Sum > 0").fetchall()[0][0]
    assert total == want
    firsts = got.filter("session_no = 1").count()
    assert firsts == con.sql(
        "SELECT count(DISTINCT OrderID) FROM ledger WHERE TransactionType IN (0, 7) AND Sum > 0").fetchall()[0][0]
