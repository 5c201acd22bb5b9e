"""Every query that has a DuckDB statement returns the same rows as that statement, on the
smallest tables and on the tables with odd rows (NULLs, repeated rows, repeated keys)."""

import pytest

from tallyloom.plans.duckdb_sql import available, duckdb_sql

from . import compare
from .registry import query

DATASETS = ("sf0.001", "odd")


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", available())
def test_query_matches_duckdb(spark, dataset, name):
    source = compare.data_dir(dataset)
    df = query(name)(spark, source)
    if dataset == DATASETS[0]:
        assert df.columns == compare.duckdb_columns(duckdb_sql(name), source)
    got = compare.spark_rows(df)
    want = compare.duckdb_rows(duckdb_sql(name), source)
    only_spark, only_duckdb = compare.diff(got, want)
    assert not only_spark and not only_duckdb, f"{name}: spark-only {only_spark[:3]} duckdb-only {only_duckdb[:3]}"
    assert len(got) == len(want)
