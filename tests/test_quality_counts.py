"""The one-pass quality report counts what the individual checks return, row for row."""

from __future__ import annotations

import os

import pytest

from cabflow.operators.quality import failure_count
from cabflow.plans import checks, core, staging
from cabflow.sources import TripFeeds
from tests.conftest import data_root


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_report_counts_equal_violation_rows(spark, folder_name):
    folder = os.path.join(data_root(), folder_name)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} is missing")
    feeds = TripFeeds(spark, folder)
    green = staging.stage_green_trips(feeds.green())
    yellow = staging.stage_yellow_trips(feeds.yellow())
    zones = core.build_zone_dimension(feeds.zones())
    report = checks.taxi_quality_report(green, yellow, zones).collect()
    one_by_one = [failure_count(c).first() for c in checks.taxi_checks(green, yellow, zones)]
    assert [(r.check_name, r.severity, r.failures) for r in report] == [
        (r.check_name, r.severity, r.failures) for r in one_by_one
    ]
