"""Column expressions shared by the reports.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation, and date bounds fold to literals that reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

DateLike = str | dt.date


def as_date(value: DateLike) -> dt.date:
    """An ISO ``YYYY-MM-DD`` string or a date, as a ``datetime.date``."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def date_lit(value: DateLike) -> Column:
    return F.lit(as_date(value))


def add_months(value: DateLike, months: int) -> dt.date:
    """Calendar month arithmetic, the day clamped to the month's end as in SQL."""
    d = as_date(value)
    total = d.year * 12 + (d.month - 1) + months
    year, month = divmod(total, 12)
    month += 1
    last = (dt.date(year + (month // 12), month % 12 + 1, 1) - dt.timedelta(days=1)).day
    return dt.date(year, month, min(d.day, last))


def decimal_lit(value: float | int | str | Decimal) -> Column:
    """An exact decimal literal, so that thresholds compare without rounding."""
    return F.lit(value if isinstance(value, Decimal) else Decimal(str(value)))


def exceeds_share(value: Column, fraction: float | int | str | Decimal, total: Column) -> Column:
    """Whether ``value`` is above ``fraction * total``, for money sums, without rounding.

    Spark rounds a decimal product that needs more than 38 digits.  The sums are
    therefore compared with as many whole digits as leave room for all decimals of
    the fraction; a sum too large for that is an error, never a wrong answer.
    """
    part = fraction if isinstance(fraction, Decimal) else Decimal(str(fraction))
    decimals = max(0, -part.as_tuple().exponent)
    whole = max(1, part.adjusted() + 1)
    money = DecimalType(37 - decimals - whole, 2)
    return value.cast(money) > F.lit(part) * total.cast(money)


def net_revenue(price: str = "l_extendedprice", discount: str = "l_discount") -> Column:
    """``price * (1 - discount)``: exact decimal, null when either term is null."""
    return F.col(price) * (F.lit(1) - F.col(discount))


def in_period(column: str, start: DateLike, months: int) -> Column:
    """Half-open period ``[start, start + months)`` on a date column."""
    return (F.col(column) >= date_lit(start)) & (F.col(column) < F.lit(add_months(start, months)))


def in_range(column: str, first: DateLike, last: DateLike) -> Column:
    """Inclusive date range ``[first, last]``."""
    return F.col(column).between(date_lit(first), date_lit(last))


def received_late(commit: str = "l_commitdate", receipt: str = "l_receiptdate") -> Column:
    """A line received after its commit date; a null date is never late."""
    return F.coalesce(F.col(commit) < F.col(receipt), F.lit(False))


def quarter_start(column: str) -> Column:
    return F.trunc(F.col(column), "quarter")


def month_start(column: str) -> Column:
    return F.trunc(F.col(column), "month")


def share(numerator: Column, denominator: Column, scale: float = 1.0) -> Column:
    """``scale * numerator / denominator`` as a double; null on a zero or null divisor.

    Both sums are exact decimals; they are turned into doubles before the one
    division, so the result does not depend on decimal division rules.
    """
    num = numerator.cast("double")
    if scale != 1.0:
        num = F.lit(float(scale)) * num
    return F.try_divide(num, denominator.cast("double"))


def words_in_order_pattern(words: tuple[str, ...] | list[str]) -> str:
    """A ``LIKE`` pattern matching text that holds ``words`` in that order."""
    escaped = [w.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_") for w in words]
    return "%" + "%".join(escaped) + "%"


def has_words_in_order(column: str, words: tuple[str, ...] | list[str]) -> Column:
    """True when the text holds the words in order; null text gives null."""
    return F.col(column).like(words_in_order_pattern(words))


def name_matches(column: str, word: str, match: str) -> Column:
    """Case-sensitive test of a word as prefix, suffix or anywhere in the text."""
    c = F.col(column)
    if match == "prefix":
        return c.startswith(word)
    if match == "suffix":
        return c.endswith(word)
    if match == "contains":
        return c.contains(word)
    raise ValueError(f"match must be 'prefix', 'suffix' or 'contains', not {match!r}")


def all_not_null(columns: list[str] | tuple[str, ...]) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def any_null(columns: list[str] | tuple[str, ...]) -> Column:
    return ~all_not_null(columns)
