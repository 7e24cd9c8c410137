"""Every job that has a SQL statement beside its code equals that statement
(run in DuckDB over the same tables) as a multiset of rows."""

import pytest

from paywatch import jobs
from tests.helpers import PLANS_DIR, duck, norm, sql_file

NAMES = sorted(p.stem for p in PLANS_DIR.glob("*.sql"))


@pytest.fixture(scope="module")
def con(root):
    return duck(f"{root}/sf0.01")


@pytest.mark.parametrize("name", NAMES)
def test_job_equals_sql(spark, root, con, name):
    got = sorted((tuple(norm(x) for x in r) for r in getattr(jobs, name)(spark, f"{root}/sf0.01").collect()),
                 key=repr)
    want = sorted((tuple(norm(x) for x in r) for r in con.sql(sql_file(name, report_date=jobs.REPORT_DATE)).fetchall()),
                  key=repr)
    assert got == want
