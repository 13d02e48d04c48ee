"""Every query with a DuckDB statement of its result must equal it."""

import pytest

from tests.compare import assert_same_rows, duckdb_rows, spark_rows
from tests.conftest import data_dir
from tickwise.plans import oracle_names, oracle_sql
from tickwise.plans.catalog import catalog


@pytest.mark.parametrize("name", oracle_names())
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_query_equals_oracle(spark, name, scale):
    folder = data_dir(scale)
    expected = duckdb_rows(oracle_sql(name), folder)
    actual = spark_rows(catalog()[name](spark, folder))
    assert_same_rows(actual, expected)
