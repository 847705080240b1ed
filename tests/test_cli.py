"""Tests for the command-line interface."""

import re
import subprocess
import sys
from pathlib import Path

import pytest
from scorebox.cli import main
from scorebox.plans.catalogue import discover_jobs

REPOSITORY = Path(__file__).parents[1]


def test_strict_export_exits_with_validation_error(spark, tmp_path):
    (tmp_path / "people.csv").write_text("identifier\n")
    (tmp_path / "empty.json").write_text("")
    with pytest.raises(SystemExit, match="empty.json breaks unreadable"):
        main(["export", str(tmp_path), str(tmp_path / "csv"), "--strict"])
    assert not (tmp_path / "csv").exists()


def test_runs_job_by_name(spark, sample_folder, tmp_path):
    main(
        [
            "run",
            "team_head_to_head",
            sample_folder,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() > 0


def test_every_job_is_listed_and_documented_with_its_description(capsys):
    main(["jobs"])
    listed_jobs = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(listed_jobs) == list(discover_jobs())
    jobs_doc = (REPOSITORY / "JOBS.md").read_text("utf-8")
    assert (
        dict(re.findall(r"^\| `(\w+)` \| (.*) \|$", jobs_doc, re.MULTILINE))
        == listed_jobs
    )
