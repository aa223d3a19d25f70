"""Every job that has a DuckDB statement returns exactly its rows, on the
regular tables and on the copy with nulls, repeated rows and repeated keys."""

import pytest

from reelsight import jobs, sql
from tests.compare import duck, duck_rows, spark_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sql.names())
def test_job_matches_statement(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    df = getattr(jobs, name)(spark, root)
    got = spark_rows(df)
    want = duck_rows(duck(root), sql.statement(name), df.columns)
    assert got == want
