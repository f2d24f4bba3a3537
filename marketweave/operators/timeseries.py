"""Per-series window operators: fills, lags, rolling statistics, calendars.

Every window is partitioned by the series keys and ordered by date, so one
series is processed in one task while many series run in parallel.  Frames
are bounded row frames (or whole-partition aggregates computed once), so no
operator is quadratic in the series length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def series_window(keys: Sequence[str], order: str = "date"):
    return Window.partitionBy(*keys).orderBy(order)


def upto_current(keys: Sequence[str], order: str = "date"):
    return series_window(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def whole_series(keys: Sequence[str]):
    return Window.partitionBy(*keys)


def forward_fill(col: str, keys: Sequence[str], order: str = "date") -> Column:
    """Latest non-null value up to the current row; leading gaps stay null."""
    return F.last(F.col(col), ignorenulls=True).over(upto_current(keys, order))


def fill_both_ways(col: str, keys: Sequence[str], order: str = "date") -> Column:
    """Forward fill, then fill the leading gap from the first non-null value.

    After a forward fill only rows before the first non-null value are still
    null, and a backward fill gives each of them that first value, so one
    whole-partition aggregate replaces an unbounded-following frame.
    """
    first = F.min_by(F.col(col), F.when(F.col(col).isNotNull(), F.col(order)))
    return F.coalesce(forward_fill(col, keys, order), first.over(whole_series(keys)))


def backward_fill(col: str, keys: Sequence[str], order: str = "date") -> Column:
    """Next non-null value from the current row on (descending-order frame)."""
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return F.last(F.col(col), ignorenulls=True).over(w)


def lag_diff(col: str, n: int, keys: Sequence[str], order: str = "date") -> Column:
    """Value minus the value n rows earlier; null if either is missing."""
    return F.col(col) - F.lag(F.col(col), n).over(series_window(keys, order))


def pct_change_rows(col: str, n: int, keys: Sequence[str], order: str = "date") -> Column:
    """(value / value n rows earlier - 1) * 100; null on zero or missing."""
    prev = F.lag(F.col(col), n).over(series_window(keys, order))
    return (F.try_divide(F.col(col), prev) - F.lit(1.0)) * F.lit(100.0)


def _over_full_frame(stat: Column, col: str, n: int, keys: Sequence[str], order: str) -> Column:
    """``stat`` over the current and previous n-1 rows; null unless ``col`` is non-null in all n."""
    w = series_window(keys, order).rowsBetween(-(n - 1), Window.currentRow)
    return F.when(F.count(F.col(col)).over(w) == n, stat.over(w))


def rolling_mean(col: str, n: int, keys: Sequence[str], order: str = "date") -> Column:
    """Mean of the current and previous n-1 rows; null unless all n are non-null."""
    return _over_full_frame(F.avg(col), col, n, keys, order)


def rolling_std(col: str, n: int, keys: Sequence[str], order: str = "date") -> Column:
    """Sample deviation over n rows, with the rule of ``rolling_mean``."""
    return _over_full_frame(F.stddev_samp(col), col, n, keys, order)


def zscore(col: str, keys: Sequence[str]) -> Column:
    """(value - mean) / population deviation over the whole series, nulls ignored.

    Null when the deviation is zero or undefined.  Uses future rows, so it is
    a report statistic, not a backtest feature.
    """
    w = whole_series(keys)
    sd = F.stddev_pop(F.col(col)).over(w)
    return F.when(sd != 0, (F.col(col) - F.avg(F.col(col)).over(w)) / sd)


def expand_to_days(df: DataFrame, keys: Sequence[str], date_col: str = "date") -> DataFrame:
    """Step each row forward over the calendar days until the next row.

    Rows must be unique per (keys, date).  Each row is repeated for every day
    from its date to the day before the next row's date (the last row only for
    its own day), so the series covers every day from its first to its last
    date without a join against a generated calendar.  ``_day_offset`` is 0
    on the row's own date.
    """
    nxt = F.lead(F.col(date_col)).over(series_window(keys, date_col))
    last_day = F.coalesce(F.date_sub(nxt, 1), F.col(date_col))
    return (df.withColumn("_last_day", last_day)
              .select("*", F.posexplode(F.sequence(F.col(date_col), F.col("_last_day"))
                                        ).alias("_day_offset", "_day"))
              .drop(date_col, "_last_day")
              .withColumnRenamed("_day", date_col))


def tail_flag(n: int, keys: Sequence[str], order: str = "date") -> Column:
    """True for the n rows with the latest dates of each series."""
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return F.row_number().over(w) <= n


def sequence_inputs(col: str, length: int, keys: Sequence[str], order: str = "date") -> Column:
    """The ``length`` previous values, oldest first (null if any is missing)."""
    w = series_window(keys, order)
    return F.array(*[F.lag(F.col(col), k).over(w) for k in range(length, 0, -1)])
