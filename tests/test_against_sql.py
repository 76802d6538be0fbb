"""Every job with independent SQL gives the same rows as that SQL run by
DuckDB over the same exports."""

import pytest
from support import diff_rows, duck, duck_rows

from marketfin import jobs
from marketfin.plans import sql as independent

# Every relation with independent SQL that is also a job.
NAMES = [n for n in independent.names() if hasattr(jobs, n)]


@pytest.fixture(scope="module")
def con(small_dir):
    return duck(small_dir)


@pytest.fixture(scope="module")
def odd_con(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("name", NAMES)
def test_matches_independent_sql(spark, small_dir, con, name):
    check(spark, small_dir, con, name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_independent_sql_on_odd_rows(spark, odd_dir, odd_con, name):
    """The small copy with NULLs, repeated rows and repeated keys."""
    check(spark, odd_dir, odd_con, name)


def check(spark, folder, con, name):
    df = getattr(jobs, name)(spark, folder)
    columns, expected = duck_rows(con, independent.statement(name))
    assert df.columns == columns
    actual = [tuple(r) for r in df.collect()]
    problems = diff_rows(actual, expected)
    assert not problems, "\n".join(problems)
