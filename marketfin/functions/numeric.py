"""Money and ratio arithmetic.

Money is held as text-exact decimals while it is summed and averaged, so
totals do not depend on the order in which partitions are combined, and only
the final value is returned as a double.  Rounding is half away from zero on
the decimal value, which is what Spark's ``round`` does for decimals.

Exports may hold any number, and one of 10^18 fits no exact sum.  So a money
total (``total``) is a struct of its exact value, NULL if a part does not fit,
and its ``rough`` value in double precision, which then takes its place: at
that size a double has no cents left to round.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Summation type for money: ten decimal places keep every parsed value exact.
MONEY = DecimalType(38, 10)
# A single amount in an exact total: sums of 10^10 of them still fit ``MONEY``.
PART = DecimalType(28, 10)
# Operands of an exactly rounded quotient: wide enough for 20 integer digits,
# narrow enough that products with small whole numbers lose no digit.
OPERAND = DecimalType(30, 10)
# Working type for rounding stored doubles.
EXACT = DecimalType(38, 18)
# Accuracy of Spark's quantile sketches for per-group medians and
# percentiles: rank error at most n / 20000, half of the n / 10000 the
# reports promise, so the promise holds with margin.
SKETCH_ACCURACY = 20000
# Counts as decimals: no fraction, so quotients keep many fractional digits.
COUNT = DecimalType(20, 0)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str) -> Column:
    """A double money value as an exact decimal (shortest decimal form).

    NULL for a value of 10^28 or more, which the decimal cannot hold."""
    return _col(c).try_cast(MONEY)


def as_double(c: Column | str) -> Column:
    return _col(c).cast("double")


def total(c: Column | str) -> Column:
    """Aggregate: the sum of a money column as a struct (``exact``, ``rough``)."""
    part = _col(c).try_cast(PART)
    return _total(part, _col(c).cast("double"))


def total_again(c: Column | str) -> Column:
    """Aggregate: the sum of a column of totals, again as a total."""
    return _total(_col(c)["exact"], _col(c)["rough"])


def _total(exact: Column, rough: Column) -> Column:
    return F.struct(F.when(F.count(exact) == F.count(rough), F.try_sum(exact)).cast(MONEY).alias("exact"),
                    F.sum(rough).alias("rough"))


def total_over(c: Column | str, window) -> Column:
    """The sum of a column of totals over a window, as a total."""
    exact, rough = _col(c)["exact"], _col(c)["rough"]
    whole = F.count(exact).over(window) == F.count(rough).over(window)
    return F.struct(F.when(whole, F.try_sum(exact).over(window)).cast(MONEY).alias("exact"), F.sum(rough).over(window).alias("rough"))


def plus(a: Column | str, b: Column | str) -> Column:
    """Two totals added; NULL if one is."""
    a, b = _col(a), _col(b)
    return F.struct(F.try_add(a["exact"], b["exact"]).try_cast(MONEY).alias("exact"), (a["rough"] + b["rough"]).alias("rough"))


def amount(c: Column | str, places: int | None = None) -> Column:
    """A total as a double, optionally rounded half away from zero."""
    exact = _col(c)["exact"]
    return F.coalesce((exact if places is None else F.round(exact, places)).cast("double"), _col(c)["rough"])


def mean(c: Column | str, count: Column | str, places: int | None = None) -> Column:
    """A total divided by a row count, as a double, optionally rounded; NULL when the count is 0."""
    exact = mean_of(_col(c)["exact"], count)
    return F.coalesce((exact if places is None else F.round(exact, places)).cast("double"), ratio(_col(c)["rough"], count))


def rounded(c: Column | str, places: int) -> Column:
    """A number rounded half away from zero, as a double.  One of 10^20 or more has nothing to round."""
    return F.coalesce(F.round(_col(c).try_cast(EXACT), places).cast("double"), _col(c).cast("double"))


def mean_of(total: Column | str, count: Column | str) -> Column:
    """A money total divided by a row count, as a decimal with at least ten
    fractional digits; NULL when the count is 0."""
    return F.try_divide(_col(total).try_cast(MONEY), _col(count).cast(COUNT))


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den in double precision; NULL when den is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def pct(num: Column | str, den: Column | str, places: int | None = None) -> Column:
    """num × 100 / den as a double, optionally rounded half away from zero
    (see ``rounded_quotient``)."""
    if places is None:
        return F.try_divide(_col(num).cast("double") * F.lit(100.0), _col(den).cast("double"))
    return rounded_quotient(num, den, places, scale=100)


def pct_of_total(part: Column | str, whole: Column | str, places: int) -> Column:
    """``pct`` of two totals."""
    part, whole = _col(part), _col(whole)
    exact = part["exact"].isNotNull() & whole["exact"].isNotNull()
    return F.when(exact, pct(part["exact"], whole["exact"], places)).otherwise(pct(part["rough"], whole["rough"], places))


def rounded_quotient(num: Column | str, den: Column | str, places: int, scale: int = 1) -> Column:
    """num × scale / den, rounded half away from zero to ``places`` decimals.

    A decimal or double quotient is itself rounded, and rounding it again can
    push a value across a tie.  Here the rounded result is one whole-number
    division of exact decimals; only operands of 10^20 or more are divided as
    doubles.  NULL when den is 0 or either side is NULL.
    """
    n, d = _col(num).try_cast(OPERAND), _col(den).try_cast(OPERAND)
    twice = F.abs(n) * F.lit(2 * scale * 10 ** places) + F.abs(d)
    steps = F.call_function("div", twice, F.abs(d) * F.lit(2)).cast("double") / F.lit(float(10 ** places))
    exact = F.when(d != 0, F.when((n < 0) != (d < 0), -steps).otherwise(steps))
    rough = F.round(ratio(num, den) * F.lit(float(scale)), places)
    return F.when(n.isNotNull() & d.isNotNull(), exact).otherwise(rough)
