"""Queries against their reference SQL, run by DuckDB over the same tables.

Each ``listenlake/plans/sql/<name>.sql`` states what query ``<name>`` returns;
the test runs both at sf0.01 and on the odd copy, and compares the rows as multisets.
"""

from __future__ import annotations

import datetime
import os
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pytest

from listenlake.plans import queries

SQL_DIR = Path(queries.__file__).parent / "sql"
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))
TABLES = [
    "listen_history", "track_catalog", "ingest_cursors", "topic_records", "issues", "workflow_runs",
    "run_artifacts", "telemetry_records", "rubrics", "agent_outputs", "agent_grades",
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    path = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(path, t + '.parquet')}')")
    yield path, con
    con.close()


def _norm(v):
    if isinstance(v, np.ndarray):
        v = v.tolist()
    if isinstance(v, list):
        return [_norm(x) for x in v]
    if v is None or (not isinstance(v, (list, tuple, dict)) and pd.isna(v)):
        return None
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime()
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


@pytest.mark.parametrize("name", NAMES)
def test_query_equals_reference_sql(spark, tables, name):
    data_dir, duck = tables
    expected_df = duck.execute((SQL_DIR / f"{name}.sql").read_text()).fetchdf()
    got_df = getattr(queries, name)(spark, data_dir)
    cols = got_df.columns
    assert sorted(cols) == sorted(expected_df.columns)
    got = sorted((tuple(_norm(v) for v in r) for r in got_df.collect()), key=_key)
    exp = sorted((tuple(_norm(v) for v in r) for r in expected_df[cols].itertuples(index=False, name=None)), key=_key)
    assert len(got) == len(exp)
    assert got == exp
