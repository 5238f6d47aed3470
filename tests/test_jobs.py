"""End-to-end jobs: what they write, what they return and what a rerun does."""

from __future__ import annotations

import os
import tempfile

from stillwater.operators import catalog as cat
from stillwater.plans import jobs
from stillwater.plans.tables import read_table


def _scratch(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=prefix, dir="/tmp")


def test_bootstrap_twice_changes_nothing(spark, small_dir):
    listing = read_table(spark, small_dir, "feed_files")
    catalog = cat.catalog_from_fields(read_table(spark, small_dir, "station_fields"))
    first = jobs.bootstrap_station_catalog_job(spark, listing, catalog, _scratch("boot-"))
    second = jobs.bootstrap_station_catalog_job(spark, listing, first, _scratch("boot-"))
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0
