"""Laws tying queries to each other over the given tables."""

from __future__ import annotations

import pytest

from stillwater.operators import arrival, merge
from stillwater.operators import catalog as cat
from stillwater.plans import catalog, streams
from stillwater.plans.tables import read_table
from stillwater.schema import OBSERVATION_COLUMNS
from stillwater.sources import messages as msg


@pytest.fixture(scope="module", params=["small", "odd"])
def data_dir(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_catalog_store_round_trip(spark, data_dir):
    records = catalog.catalog_from_fields(spark, data_dir)
    assert _same(cat.catalog_from_fields(cat.catalog_to_fields(records)), records)


def test_last_report_update_takes_the_log_when_present(spark, data_dir):
    updated = {r.station_id: r.last_report for r in catalog.update_last_report(spark, data_dir).collect()}
    stored = {r.station_id: r.last_report for r in catalog.catalog_from_fields(spark, data_dir).collect()}
    decoded = msg.decode_messages(read_table(spark, data_dir, "messages"))
    latest = {r.station_id: r.event_time for r in arrival.latest_report(decoded.select(*OBSERVATION_COLUMNS)).collect()}
    assert set(updated) == set(stored)
    for sid, value in updated.items():
        assert value == latest.get(sid, stored[sid])
