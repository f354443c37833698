"""Trip analytics on Spark for street-hail, medallion and for-hire-vehicle trip feeds.

The package turns raw trip feeds and a zone lookup into typed, keyed and deduplicated
staging tables, zone-joined fact tables, data-quality reports and analytical marts
(quarterly revenue growth, exact fare percentiles, route travel-time rankings and more).

Every job is a plain function from DataFrames (or a session and a data folder) to a
DataFrame, expressed with Spark's own operators so Catalyst plans and distributes it.

Sub-packages:

* ``functions``  column expressions: casts, surrogate keys, payment decoding, date parts
* ``sources``    scans of the raw feeds and zone lookup, table sinks, the batch log
* ``operators``  reusable relational blocks: dedup, zone joins, exact percentiles, ranks,
                 quality checks and sketches
* ``plans``      the jobs: staging, core models, marts, reports, the full build and the
                 incremental (batch-by-batch) jobs
* ``streaming``  Structured Streaming versions of staging, fact building and aggregates
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
