"""The command line lists every job and sets the report dates."""

from __future__ import annotations

import datetime as dt

import pytest

from forecourt import __main__ as cli
from forecourt.plans import jobs


def test_lists_every_job(capsys):
    assert cli.main(["list"]) == 0
    out = capsys.readouterr().out
    for name in ("coupon_sales", "extract_reports", "streaming_card_sales", "late_arrivals"):
        assert name in out


def test_dates_are_set_and_checked(monkeypatch):
    monkeypatch.setattr(jobs, "AS_OF", jobs.AS_OF)
    monkeypatch.setattr(jobs, "RANGE_START", jobs.RANGE_START)
    monkeypatch.setattr(jobs, "RANGE_END", jobs.RANGE_END)
    cli.set_dates("2026-06-30", None, None)
    assert jobs.AS_OF == dt.date(2026, 6, 30) == jobs.RANGE_END
    with pytest.raises(SystemExit):
        cli.set_dates(None, "2027-01-01", "2026-01-01")
