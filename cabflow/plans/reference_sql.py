"""Reference SQL (DuckDB dialect) that states what each job returns.

Each ``<name>.sql`` file beside the job modules computes the result of the job of that
name over the raw tables, registered as views named ``green_trips``, ``yellow_trips``,
``fhv_trips`` and ``taxi_zones``. ``{{other}}`` inside a file stands for the result of
``other.sql`` as a subquery, so staging is written once. The tests compare each job with
its reference; where a job leaves a choice open (which duplicate survives), the
reference makes the same choice the job makes.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_HERE = Path(__file__).resolve().parent
_INCLUDE = re.compile(r"\{\{\s*([a-z0-9_]+)\s*\}\}")


def reference_sql_names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


@cache
def reference_sql(name: str) -> str:
    """The reference SQL of job ``name`` with every ``{{other}}`` expanded."""
    text = (_HERE / f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: "(" + reference_sql(m.group(1)) + ")", text).strip().rstrip(";")
