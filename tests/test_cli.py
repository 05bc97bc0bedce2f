"""The command-line runner lists every job and runs one over a table folder."""

from __future__ import annotations

import os

from riskflow import cli


def test_list_names_jobs(capsys):
    assert cli.main(["list"]) == 0
    out = capsys.readouterr().out
    for name in ("score_topic_transactions", "train_boosted_job", "land_topic_stream"):
        assert name in out
