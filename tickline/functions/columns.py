"""Column expressions used across operators: safe division, finiteness, rolling frames."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

INF = float("inf")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_div(a: str | Column, b: str | Column) -> Column:
    """a / b, NULL when b is 0 or NULL (never raises, never NaN)."""
    a, b = col(a), col(b)
    return F.when(b != 0, a / b)


def is_finite(c: str | Column) -> Column:
    c = col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(INF))


def finite_or_null(c: str | Column) -> Column:
    """NaN and +/-infinity become NULL."""
    c = col(c)
    return F.when(is_finite(c), c)


def series_window(key: str | list[str] = "ticker", order: str = "date") -> WindowSpec:
    keys = [key] if isinstance(key, str) else list(key)
    return Window.partitionBy(*keys).orderBy(order)


def running(w: WindowSpec) -> WindowSpec:
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def whole(key: str | list[str] = "ticker") -> WindowSpec:
    keys = [key] if isinstance(key, str) else list(key)
    return Window.partitionBy(*keys)


def rolling(agg: Callable[[Column], Column], c: str | Column, n: int, w: WindowSpec) -> Column:
    """agg over the current row and the n-1 before it; NULL unless all n values are non-NULL."""
    c = col(c)
    frame = w.rowsBetween(-(n - 1), Window.currentRow)
    return F.when(F.count(c).over(frame) == n, agg(c).over(frame))


def quantile_bounds(c: str | Column, key: str | list[str] = "ticker",
                    lower: float = 0.01, upper: float = 0.99) -> Column:
    """[lower, upper] quantiles of ``c`` over each whole series (exact, linear interpolation).

    Infinite values take part. Materialise this as its own column once and pass it to ``clip``,
    so the window aggregate is evaluated a single time per series.
    """
    return F.percentile(col(c), F.array(F.lit(lower), F.lit(upper))).over(whole(key))


def clip(c: str | Column, bounds: str | Column) -> Column:
    """Clip to ``bounds`` = [lo, hi]; a bound that is not finite is not applied; NULL stays NULL."""
    c, b = col(c), col(bounds)
    lo, hi = b[0], b[1]
    return (F.when(c.isNull(), c)
            .when(is_finite(lo) & (c < lo), lo)
            .when(is_finite(hi) & (c > hi), hi)
            .otherwise(c))


def utc_date(ts: str | Column) -> Column:
    """Calendar day in UTC of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_midnight(d: str | Column) -> Column:
    """Midnight UTC of a date as a timestamp, independent of the session time zone."""
    return F.timestamp_micros(F.unix_date(col(d)).cast("long") * F.lit(86_400_000_000))


def is_utc_midnight(ts: str | Column) -> Column:
    return F.pmod(F.unix_micros(col(ts)), F.lit(86_400_000_000)) == 0


def parse_iso_date(text: str | Column) -> Column:
    """Strict YYYY-MM-DD parse (surrounding white space ignored); NULL when it does not parse."""
    t = F.regexp_replace(col(text), r"^\s+|\s+$", "")
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(t, "yyyy-MM-dd"))
