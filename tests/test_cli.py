"""The command line parses its jobs and runs one against a warehouse."""

from __future__ import annotations

import pytest

from hourcast.__main__ import _parser, main


def test_every_job_needs_its_folders():
    with pytest.raises(SystemExit):
        _parser().parse_args(["load", "--warehouse", "w"])
    args = _parser().parse_args(["stream-load", "--warehouse", "w", "--raw", "r", "--checkpoint", "c", "--once"])
    assert args.once and args.job == "stream-load"


def test_dashboard_job_prints_the_panels(spark, capsys):
    from .conftest import data_dir

    assert main(["dashboard", "--tables", data_dir("sf0.001")]) == 0
    out = capsys.readouterr().out
    for panel in ("raw_documents", "processing_ratio", "volume_over_time", "last_collection"):
        assert panel in out
    assert "only showing top" not in out
