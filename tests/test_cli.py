"""The command-line runner."""

from __future__ import annotations

from gridspread.__main__ import main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out.split()
    assert "market_fact" in out and "monthly_summary" in out
