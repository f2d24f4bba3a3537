"""Run stamps.  Jobs take the run time as an argument so reruns reproduce."""

from __future__ import annotations

import datetime as dt

# Stamp used when a caller passes no run time (reproducible reruns).
DEFAULT_RUN_TS = dt.datetime(2025, 1, 1, 0, 0, 0)


def run_time(run_ts: dt.datetime | None) -> dt.datetime:
    return run_ts if run_ts is not None else DEFAULT_RUN_TS


def ntz_literal(ts: dt.datetime):
    """A zone-less timestamp literal, the same whatever the session time zone."""
    from pyspark.sql import functions as F
    return F.to_timestamp_ntz(F.lit(ts.strftime("%Y-%m-%d %H:%M:%S.%f")))


def run_stamp(run_ts: dt.datetime | None):
    """The run time (or the default stamp) as a zone-less timestamp literal."""
    return ntz_literal(run_time(run_ts))
