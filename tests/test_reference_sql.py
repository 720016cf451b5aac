"""Every query with reference SQL returns exactly what the SQL states (DuckDB
over the same Parquet tables)."""

import pytest

from compare import diff, duck, rows_of_duck, rows_of_spark
from ledgerspark.plans import categorization, features, jobs, mart, staging, streams

MODULES = [categorization, features, mart, staging, jobs, streams]
CASES = sorted((m.__name__.split(".")[-1], n[:-4].lower()) for m in MODULES for n in dir(m)
               if n.endswith("_SQL") and not n.startswith("_") and callable(getattr(m, n[:-4].lower(), None)))


def test_cases_found():
    assert len(CASES) >= 50


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("module,name", CASES)
def test_matches_reference_sql(spark, sf001, con, module, name):
    mod = {m.__name__.split(".")[-1]: m for m in MODULES}[module]
    df = getattr(mod, name)(spark, sf001)
    cols, expected = rows_of_duck(con, getattr(mod, name.upper() + "_SQL"))
    assert df.columns == cols
    problem = diff(rows_of_spark(df), expected)
    assert problem is None, problem
