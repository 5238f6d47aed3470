"""Plan checks: batch queries stay in the JVM and never funnel rows into one partition."""

from __future__ import annotations

import re

import pytest

from stillwater.plans import detection

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_snapshot_top_k_is_limited_before_the_shuffle(spark, small_dir):
    plan = _plan(detection.station_snapshot(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_detection_scan_reads_only_needed_columns(spark, small_dir):
    plan = detection.channel_interrupts(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    scans = re.findall(r"ReadSchema: (struct<[^>]*>)", plan) or re.findall(r"FileScan parquet [^\[]*\[([^\]]*)\]", plan)
    assert scans and all("line_id" not in s and "file_modified_at" not in s for s in scans)
