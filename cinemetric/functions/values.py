"""Scalar conversions of landed text: numbers and release years.

Every conversion is total: text that does not fit gives null (or the documented
fallback) and never raises, so ANSI mode cannot stop a job on a dirty row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE_NUMBER = r"^[+-]?[0-9]+$"
#: Optional sign, digits, optional decimal point and fraction.
DECIMAL_NUMBER = r"^[+-]?[0-9]+(\.[0-9]*)?$"
#: Y-M-D prefix of the lenient batch date rule, each part 1 to 4 digits.
LENIENT_DATE = r"^\s*([0-9]{1,4})-([0-9]{1,4})-([0-9]{1,4})"
STRICT_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def whole_number(text: Column, to: str = "bigint") -> Column:
    """``text`` as an integer when it is one (optional sign), else null."""
    return F.when(text.rlike(WHOLE_NUMBER), text.try_cast(to))


def decimal_number(text: Column) -> Column:
    """``text`` as a double when it is a plain decimal number, else null."""
    return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))


def lenient_year(text: Column) -> Column:
    """Year of 1 January Y plus M-1 months plus D-1 days, or -1.

    The batch jobs accept any text that starts (after white space) with
    ``Y-M-D``; months and days roll over, so ``1995-13-01`` is in 1996 and
    ``2001-02-30`` in March 2001. Trailing text is ignored.
    """
    def part(i: int) -> Column:
        return F.regexp_extract(text, LENIENT_DATE, i).cast("int")

    matched = text.rlike(LENIENT_DATE)
    start = F.make_date(part(1), F.lit(1), F.lit(1))
    rolled = F.date_add(F.add_months(start, part(2) - 1), part(3) - 1)
    return F.coalesce(F.when(matched, F.year(rolled)), F.lit(-1)).cast("int")


def strict_date(text: Column) -> Column:
    """A valid ``yyyy-MM-dd`` date, else null (empty text included)."""
    return F.when(text.rlike(STRICT_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def strict_year(text: Column) -> Column:
    """Year of a valid ``yyyy-MM-dd`` date, else null (empty text included)."""
    return F.year(strict_date(text)).cast("int")
