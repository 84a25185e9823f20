"""The runnable-by-name list covers the reports and loads, and nothing else."""

from __future__ import annotations

import inspect

from rentlake import jobs


def test_every_named_job_takes_a_session_and_a_folder():
    listed = jobs.names()
    assert "films_per_category" in listed and "stream_sales_records" in listed
    assert "main" not in listed and "names" not in listed
    for name in listed:
        assert list(inspect.signature(getattr(jobs, name)).parameters) == ["spark", "data_dir"], name


def test_unknown_names_are_refused(capsys):
    try:
        jobs.main(["no_such_report", "/nowhere"])
    except SystemExit as stop:
        assert stop.code == 2
    assert "unknown report" in capsys.readouterr().err
