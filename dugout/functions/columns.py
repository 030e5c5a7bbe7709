"""Column expressions with fixed numeric and text semantics.

They keep the arithmetic exact where results are reported to a number of
places, and make empty or degenerate groups give NULL rather than an error
(Spark runs with ANSI arithmetic, where a zero divisor raises).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(a: ColumnOrName, b: ColumnOrName | int) -> Column:
    """Integer quotient truncated toward zero; NULL when ``b`` is 0 or NULL."""
    divisor = F.lit(b) if isinstance(b, int) else _col(b)
    return F.call_function("div", _col(a), F.nullif(divisor, F.lit(0)))


def decade_of(year: ColumnOrName) -> Column:
    """``year div 10 * 10`` as an int: 1987 gives 1980."""
    return (int_div(year, 10) * 10).cast("int")


def exact_ratio(num: ColumnOrName, den: ColumnOrName, places: int,
                precision: int = 38, num_scale: int = 0) -> Column:
    """``num / den`` computed in decimal arithmetic, rounded half away from zero.

    The numerator is widened to ``decimal(20 + num_scale, num_scale)`` (give
    ``num_scale=2`` for money) and the denominator, an integer, to
    ``decimal(20,0)``, so the quotient carries at least 18 exact digits before
    the single rounding step: ``23 / 160 * 100`` is 14.38, not the 14.37 a
    double would give.  The result is ``decimal(precision, places)``; it is NULL
    when ``den`` is 0 or either side is NULL.
    """
    n = _col(num).cast(f"decimal({20 + num_scale},{num_scale})")
    d = _col(den).cast("decimal(20,0)")
    return F.round(F.try_divide(n, d), places).cast(f"decimal({precision},{places})")


def dollars(c: ColumnOrName) -> Column:
    """Money as ``decimal(19,2)``; whole-dollar doubles convert exactly."""
    return _col(c).cast("decimal(19,2)")


def safe_corr(y: ColumnOrName, x: ColumnOrName) -> Column:
    """Pearson correlation over non-NULL pairs; NULL for fewer than two pairs
    or zero variance on either side (where ``corr`` would raise or give NaN)."""
    yy, xx = _col(y).cast("double"), _col(x).cast("double")
    r = F.try_divide(F.regr_sxy(yy, xx), F.sqrt(F.regr_sxx(yy, xx) * F.regr_syy(yy, xx)))
    return F.when(F.regr_count(yy, xx) >= 2, r)


def concat_text(*parts: ColumnOrName) -> Column:
    """Concatenate text, treating NULL parts as empty text."""
    return F.concat_ws("", *[_col(p) for p in parts])


def text_year(c: ColumnOrName) -> Column:
    """Year number of a ``YYYY-MM-DD`` text; NULL when NULL or malformed."""
    s = _col(c)
    valid = s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & F.try_to_date(s, "yyyy-MM-dd").isNotNull()
    return F.when(valid, F.substring(s, 1, 4).cast("int"))


def flag_set(c: ColumnOrName) -> Column:
    """True when a ``Y``/``N`` flag column holds ``Y``; NULL flags count as unset."""
    return F.coalesce(_col(c) == F.lit("Y"), F.lit(False))
