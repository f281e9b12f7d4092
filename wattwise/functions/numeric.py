"""Number parsing and the three kinds of rounding the reports use.

* ``parse_measure`` turns an exported text cell into a double: ``-`` and
  anything that is not a plain decimal number become NULL, thousands commas
  are removed, negatives stay.  NaN never appears.
* ``round_half_up`` is rN(x): x * 10^N rounded half away from zero, over
  10^N, evaluated on the double product exactly as written.
* ``round_half_even`` is the banker's rounding used for the cleaned
  renewable share: ``rint(x * 10^N) / 10^N``.
* ``exact_sum`` / ``exact_mean`` aggregate through a fixed-point decimal so
  that a rounded sum or mean does not depend on row order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# A plain decimal number: optional sign, digits with an optional point,
# optional exponent.  Anything else ('n/e', 'NaN', '1d', blanks) is not a value.
PLAIN_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

# Fixed-point type for exact aggregation of measures with up to 10 decimals.
EXACT = DecimalType(30, 10)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_measure(c: Column | str) -> Column:
    """Exported text cell -> double; '-' and unparsable text -> NULL."""
    raw = _col(c)
    text = F.replace(raw, F.lit(","), F.lit(""))
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double"))


def is_plain_number(c: Column | str) -> Column:
    """True when the cell, without commas, is a plain decimal number."""
    return F.regexp_replace(_col(c), ",", "").rlike(PLAIN_NUMBER)


def round_half_up(c: Column | str, digits: int) -> Column:
    """rN(x): x * 10^N rounded half away from zero, over 10^N."""
    x = _col(c)
    if digits == 0:
        return F.round(x, 0)
    scale = float(10**digits)
    return F.round(x * F.lit(scale), 0) / F.lit(scale)


def round_half_even(c: Column | str, digits: int) -> Column:
    """rint(x * 10^N) / 10^N, i.e. round half to even on the double product."""
    scale = float(10**digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def fixed_point(c: Column | str) -> Column:
    """The value in ``EXACT`` fixed point; NULL beyond its range."""
    return _col(c).try_cast(EXACT)


def _unfit(x: Column) -> Column:
    """Values beyond the fixed-point range."""
    return F.when(fixed_point(x).isNull(), x)


def exact_sum(c: Column | str, digits: int) -> Column:
    """Sum, NULLs skipped (all NULL gives NULL), rounded half up to `digits`.

    The sum runs in fixed point, so the rounded result is the same for any
    row order or partitioning.  Values too large for that are added as doubles.
    """
    x = _col(c)
    fits = F.round(F.sum(fixed_point(x)), digits).cast("double")
    return F.coalesce(fits + F.sum(_unfit(x)), fits, F.sum(_unfit(x)))


def exact_mean(c: Column | str, digits: int) -> Column:
    """Mean over non-NULL values, rounded half up to `digits`, in fixed point.

    Values too large for that add their part as doubles.
    """
    x = _col(c)
    fits = F.when(x.isNotNull(), F.coalesce(fixed_point(x), F.lit(0).cast(EXACT)))
    mean = F.round(F.avg(fits), digits).cast("double")
    return F.coalesce(mean + F.sum(_unfit(x)) / F.count(x), mean)


def count_where(cond: Column) -> Column:
    """Number of rows where `cond` is true, as a bigint (0 for no rows)."""
    return F.count(F.when(cond, F.lit(1)))
