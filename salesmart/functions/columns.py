"""Column expressions shared by the jobs.

All are built from ``pyspark.sql.functions``, so they run inside whole-stage
code generation with no Python evaluation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(19,4)"

# Season names by calendar month, as the reports label them.
WINTER_MONTHS = (12, 1, 2)


def season_of_year(date: Column) -> Column:
    """Winter for December to February, Spring for March to May, Summer for
    June to August, Autumn otherwise. A NULL date falls through to Autumn."""
    month = F.month(date)
    return (
        F.when(month.isin(*WINTER_MONTHS), F.lit("Winter"))
        .when(month < 6, F.lit("Spring"))
        .when(month < 9, F.lit("Summer"))
        .otherwise(F.lit("Autumn"))
    )


def weekday_name(date: Column) -> Column:
    """Full English day name ('Monday' ... 'Sunday'); NULL for a NULL date."""
    return F.date_format(date, "EEEE")


def discount_flag(discount: Column) -> Column:
    """0 when the discount is exactly zero, else 1 (a NULL discount gives 1)."""
    return F.when(discount == 0, F.lit(0)).otherwise(F.lit(1)).cast("tinyint")


def round_money(value: Column) -> Column:
    """Round half away from zero to four decimals and type the result as money."""
    return F.round(value, 4).cast(MONEY_TYPE)


def as_money(value: Column) -> Column:
    """Type an exact decimal expression as money (rounds half up if needed)."""
    return value.cast(MONEY_TYPE)


def csv_safe_name(name: Column) -> Column:
    """Replace every comma with two hyphens, so names survive a CSV export."""
    return F.replace(name, F.lit(","), F.lit("--"))


def normalized_unit(unit: Column) -> Column:
    """A unit code compared the way the source system does: blanks trimmed,
    case ignored."""
    return F.upper(F.trim(unit))


def contains_ignore_case(text: Column, fragment: str) -> Column:
    """True when ``fragment`` occurs in ``text`` regardless of letter case."""
    return F.lower(text).contains(fragment.lower())


def truncated_share_units(part: str, whole: str, places: int = 4) -> Column:
    """``part / whole`` truncated toward zero to ``places`` decimals, returned as
    the whole number of 10**-places units (a long). Exact for decimal columns:
    it uses Spark's integral division, which truncates. A zero ``whole`` fails
    the job whatever the ANSI setting."""
    scale = 10**places
    return F.when(
        F.col(whole) == 0,
        F.raise_error(F.concat(F.lit("zero divisor in column "), F.lit(whole))),
    ).otherwise(F.expr(f"(`{part}` * {scale}) div `{whole}`"))


def scaled_units_times(amount: Column, units: Column, places: int = 4) -> Column:
    """``amount * units * 10**-places`` rounded half away from zero to four
    decimals, exactly: the product of two scale-4 decimals has eight decimals,
    and rounding ``amount * units`` to whole numbers before the shift is the
    same as rounding the shifted value to four places."""
    shift = F.lit(Decimal(1).scaleb(-places))
    return (F.round(amount * units, 0) * shift).cast(MONEY_TYPE)
