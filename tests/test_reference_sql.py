"""Every job with reference SQL returns the same rows as DuckDB running that SQL.

Runs on the smallest sample folder and on the folder of odd rows (NULLs, repeated rows
and repeated keys) when it is present.
"""

from __future__ import annotations

import os

import duckdb
import pytest

from cabflow import runs
from cabflow.plans.reference_sql import reference_sql, reference_sql_names
from tests.conftest import data_root
from tests.helpers import bag, df_bag

TABLES = ["green_trips", "yellow_trips", "fhv_trips", "taxi_zones"]
JOBS = [name for name in reference_sql_names() if hasattr(runs, name)]


def _folders():
    root = os.environ.get("TEST_DATA_DIR", "")
    out = ["sf0.001"]
    if root and os.path.isdir(os.path.join(root, "odd")):
        out.append("odd")
    return out


@pytest.fixture(scope="module")
def duck():
    cons = {}
    for name in _folders():
        folder = os.path.join(data_root(), name)
        con = duckdb.connect()
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
        cons[name] = (folder, con)
    return cons


def test_every_job_with_sql_is_covered():
    assert len(JOBS) >= 45


@pytest.mark.parametrize("folder_name", _folders())
@pytest.mark.parametrize("job", JOBS)
def test_job_matches_reference_sql(spark, duck, job, folder_name):
    folder, con = duck[folder_name]
    got = df_bag(getattr(runs, job)(spark, folder))
    expected = bag(con.execute(reference_sql(job)).fetchall())
    assert got == expected
