"""Column functions for angles, calendar features and frequencies."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationcast.functions.sql import literal, seconds_between

# Periods of the calendar features. Spectrum frequencies use a slightly longer year.
SECONDS_PER_DAY = 86_400
SECONDS_PER_YEAR = 365.2425 * SECONDS_PER_DAY
SPECTRUM_HOURS_PER_YEAR = 24 * 365.2524


def to_radians(degrees: str) -> Column:
    return F.expr(f"`{degrees}` * pi() / 180")


def seconds_since(ts: str, origin: datetime) -> Column:
    """Return the wall-clock seconds since ``origin`` as a double, negative for earlier timestamps."""
    return F.expr(f"DOUBLE({seconds_between(literal(origin), f'`{ts}`')})")


def month_of(ts: str) -> Column:
    """Extract the month number (1 to 12)."""
    return F.month(ts)


def month_start(ts: str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.expr(f"trunc(DATE(`{ts}`), 'month')")


def cycle_angle(ts: str, origin: datetime, period_seconds: float) -> Column:
    """Return the phase angle in radians, which is zero at ``origin`` and increases by ``2 * pi`` per period."""
    return F.expr(
        f"2 * pi() * {seconds_between(literal(origin), f'`{ts}`')} / {literal(period_seconds)}"
    )


def cycles_per_year(
    k: str, n: str, samples_per_year: float = SPECTRUM_HOURS_PER_YEAR
) -> Column:
    """Return the frequency, in cycles per year, of bin ``k`` in the spectrum of ``n`` samples."""
    return F.expr(f"`{k}` * {literal(samples_per_year)} / `{n}`")
