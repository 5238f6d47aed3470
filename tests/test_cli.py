"""The command line lists the jobs and runs one into a Parquet folder."""

from __future__ import annotations

import os
import tempfile

from stillwater.__main__ import main, named_jobs


def test_every_job_is_listed(capsys):
    assert main(["list"]) == 0
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines()}
    assert {"channel_interrupts", "stream_interrupt_context", "update_feed_status"} <= listed == set(named_jobs())


def test_run_writes_the_result(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-", dir="/tmp"), "census")
    assert main(["run", "feed_format_census", small_dir, out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_feeder_sends_each_report_of_landed_downloads_once(spark, tmp_path):
    from stillwater.streaming.feeder import fed_messages

    # Made-up downloads: the second repeats the first report and adds a newer one.
    reports = [f"2026 09 01 0{hour} 00 120 5.1 6.2 MM MM MM MM 1000.{hour} 15.5 11.7 MM MM +0.4 MM" for hour in range(2)]
    for hour in range(2):
        landed = tmp_path / f"landing/2026-09-01T0{hour}"
        landed.mkdir(parents=True)
        (landed / "abcd1.txt").write_text("\n".join(["#YY MM DD", "#yr mo dy", *reports[hour::-1], ""]))
        assert main(["feeder", str(tmp_path / "landing"), str(tmp_path / "out"), "--once"]) == 0
    sent = fed_messages(spark, str(tmp_path / "out")).orderBy("offset").collect()
    assert [(r.topic, r.offset) for r in sent] == [("ABCD1-TXT", 0), ("ABCD1-TXT", 1)]
