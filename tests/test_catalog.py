"""The job catalog and the command line."""

from __future__ import annotations

import inspect
import os
import tempfile

from pitwall.__main__ import main
from pitwall.plans.catalog import JOBS


def test_every_job_takes_spark_and_root():
    for name, fn in JOBS.items():
        params = list(inspect.signature(fn).parameters)
        assert params[:2] == ["spark", "root"], name


def test_command_line_lists_jobs(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == sorted(JOBS)


def test_command_line_prints_standings_from_the_latest_season_on(spark, small_root, capsys):
    assert main(["driver_standings", small_root, "--show", "10000"]) == 0
    rows = [[c.strip() for c in line.split("|")[1:3]] for line in capsys.readouterr().out.splitlines() if line.startswith("|")][1:]
    assert rows == sorted(rows, key=lambda r: (r[0], -int(r[1]))) and len({r[1] for r in rows}) > 1
