"""Spark jobs against whole-table reference SQL run by DuckDB."""

from __future__ import annotations

import os

import duckdb
import pytest

from cellpulse.operators import reference_queries
from cellpulse.plans import jobs

from .frames import diff

TABLES = ("kpi_measurements", "scenario_specs", "spec_limits", "fault_plan", "model_responses", "kpi_csv_lines")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _check(spark, data_dir: str, name: str) -> None:
    expected = duck(data_dir).sql(reference_queries.reference_sql(name)).df()
    got = getattr(jobs, name)(spark, data_dir).toPandas()
    expected.columns = got.columns if list(expected.columns) == list(got.columns) else expected.columns
    bad = diff(got, expected)
    assert not bad, f"{name}: {len(bad)} differing rows, first: {bad[:3]}"


@pytest.mark.parametrize("name", reference_queries.names())
def test_matches_reference_sf001(spark, sf001, name):
    _check(spark, sf001, name)


@pytest.mark.parametrize("name", reference_queries.names())
def test_matches_reference_odd(spark, odd_dir, name):
    _check(spark, odd_dir, name)
