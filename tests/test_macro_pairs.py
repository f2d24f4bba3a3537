"""Macro jobs on hand-built series where rate and GDP share a code.

The observations below are made up for the test: a daily rate series with
gaps, a revision and a missing value, and a quarterly nominal/real GDP pair
with one real quarter missing.
"""

import datetime as dt
import os
import random

import pytest

from marketweave.plans import macro
from marketweave.schemas import SERIES_OBSERVATIONS, SIGNAL_INPUTS

RUN = dt.datetime(2024, 1, 1, 6, 0)


@pytest.fixture(scope="module")
def pair_dir(spark, scratch):
    rng = random.Random(3)
    rows = []
    day = dt.date(2022, 1, 3)
    rate = 1.0
    while day <= dt.date(2023, 6, 30):
        if rng.random() > 0.15:
            rate = round(rate + rng.choice([-0.05, 0, 0, 0.02, 0.05]), 2)
            rows.append(("IR.AAA", day.isoformat(), f"{rate:.2f}", RUN))
        day += dt.timedelta(days=1)
    rows.append(("IR.AAA", "2022-03-01", ".", RUN))
    rows.append(("IR.AAA", "2022-03-02", "9.99", RUN))
    rows.append(("IR.AAA", "2022-03-02", "1.11", RUN + dt.timedelta(days=1)))
    rows.append(("IR.AAA", "2022-13-01", "1.0", RUN))
    level = 100.0
    for y in (2022, 2023):
        for m in (1, 4, 7, 10):
            level *= 1 + rng.uniform(-0.02, 0.03)
            rows.append(("GDPN.AAA", f"{y}-{m:02d}-01", f"{level:.3f}", RUN))
            if (y, m) != (2022, 7):
                rows.append(("GDPR.AAA", f"{y}-{m:02d}-01", f"{level * 0.8:.3f}", RUN))
    base = os.path.join(scratch, "pairs")
    for table in ("series_observations", "economy_observations"):
        spark.createDataFrame(rows, SERIES_OBSERVATIONS).write.mode("overwrite").parquet(
            os.path.join(base, f"{table}.parquet"))
    sig = []
    for t in ("AB", "CD"):
        d = dt.date(2022, 6, 1)
        while d <= dt.date(2023, 8, 31):
            if d.weekday() < 5:
                s = None if rng.random() < 0.1 else round(rng.uniform(-1, 1), 3)
                sig.append((t, d, s, round(rng.uniform(-1, 1), 3)))
            d += dt.timedelta(days=1)
    sig.append(sig[0])
    spark.createDataFrame(sig, SIGNAL_INPUTS).write.mode("overwrite").parquet(
        os.path.join(base, "signal_inputs.parquet"))
    return base


def test_panel_is_filled_everywhere(spark, pair_dir):
    panel = macro.macro_panel(spark, pair_dir)
    assert panel.where("ffr_rate is null or gdp_level is null").count() == 0
    days = panel.select("date").distinct().count()
    assert days == panel.count()
