"""Column expressions shared by every job: text patterns, guarded casts, name casing and exact rounding.

Everything here returns a ``pyspark.sql.Column`` built from built-in functions, so it stays inside
whole-stage code generation and never calls back into Python.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text shapes accepted by the guarded casts. Patterns end with \z because Java's $ also
# matches before a trailing newline.
NUM = r"^-?\d+(\.\d+)?\z"  # optional minus, digits, optional point and digits
SINT = r"^-?\d+\z"  # optional minus and digits
UINT = r"^\d+\z"  # digits only
DATE_PREFIX = r"^(\d{1,2}/\d{1,2}/\d{4})"  # a leading month/day/year, time of day ignored
MDY_HM = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}\z"  # month/day/year hour:minute, the whole text

MONEY = "decimal(12,2)"
RATE = "decimal(5,4)"
WIDE_SUM = "decimal(22,2)"


def c(name: str | Column) -> Column:
    return F.col(name) if isinstance(name, str) else name


def matches(col: str | Column, pattern: str) -> Column:
    """True when the whole text matches; NULL for NULL text."""
    return c(col).rlike(pattern)


def guarded_cast(col: str | Column, pattern: str, type_: str) -> Column:
    """Cast text that matches ``pattern``; anything else, including overflow, becomes NULL."""
    col = c(col)
    return F.when(col.rlike(pattern), col.try_cast(type_))


def parse_date_prefix(col: str | Column) -> Column:
    """Date from a leading M/d/yyyy prefix that forms a real calendar day, else NULL."""
    prefix = F.regexp_extract(c(col), DATE_PREFIX, 1)
    return F.when(prefix != "", F.try_to_date(prefix, "M/d/yyyy"))


def parse_day_time(col: str | Column) -> Column:
    """Calendar day of a full ``M/d/yyyy H:mm`` text that forms a real date and time, else NULL."""
    col = c(col)
    ts = F.try_to_timestamp(col, F.lit("M/d/yyyy H:mm"))
    return F.when(col.rlike(MDY_HM), F.to_date(ts))


# Inserted after each non-alphanumeric so that initcap, which only starts words after a
# space, also starts one there; removed again afterwards. It never occurs in the feed.
WORD_MARK = "\u0001 "


def title_case(col: str | Column) -> Column:
    """Upper-case a letter that follows a non-alphanumeric (or starts the text), lower-case the rest.

    ``initcap`` alone only starts words after spaces; marking every other non-alphanumeric with
    a following space first gives ``O'Brien T-Shirt`` for ``o'brien t-shirt``. Most texts have none
    to mark and skip that. Built from functions that stay in generated code.
    """
    special = r"([^\p{L}\p{N} ])"
    marked = F.regexp_replace(c(col), special, "$1" + WORD_MARK)
    return F.when(c(col).rlike(special), F.replace(F.initcap(marked), F.lit(WORD_MARK), F.lit(""))).otherwise(F.initcap(c(col)))


def int_div(a: Column, b: Column) -> Column:
    """Floor division of two integer-valued columns, exact at any size (b > 0)."""
    return ((a - F.pmod(a, b)).cast("decimal(38,0)") / b.cast("decimal(38,0)")).cast("decimal(38,0)")


def round_ratio(num: Column, den: Column, places: int = 2, scale_out: str = "decimal(20,2)") -> Column:
    """num / den rounded half away from zero to ``places`` decimals, computed exactly.

    Both arguments must be integer-valued (counts, or decimals multiplied up to whole units).
    NULL when either is NULL or den is 0.
    """
    num = num.cast("decimal(38,0)")
    den = den.cast("decimal(38,0)")
    unit = 10**places
    q = int_div(F.abs(num) * (2 * unit) + F.abs(den), F.abs(den) * 2)
    negative = (num < 0) != (den < 0)
    signed = F.when(negative & (q != 0), -q).otherwise(q)
    return F.when(den != 0, (signed / F.lit(unit)).cast(scale_out))


def pct_r2(part: Column, whole: Column, scale_out: str = "decimal(5,2)") -> Column:
    """100 × part / whole rounded half away from zero to 2 places, for integer counts."""
    return round_ratio(part.cast("decimal(38,0)") * 100, whole, 2, scale_out)


def unscaled(col: Column, scale: int) -> Column:
    """A decimal with ``scale`` places as the integer count of its smallest unit."""
    return (col * F.lit(10**scale)).cast("decimal(38,0)")


def mean_r2(total: Column, count: Column, scale: int, scale_out: str = "decimal(20,2)") -> Column:
    """r2 of total / count where total is a decimal sum with ``scale`` places and count a row count."""
    return round_ratio(unscaled(total, scale), count.cast("decimal(38,0)") * F.lit(10**scale), 2, scale_out)


def rounded_with_product(a: str, b: str, then: Callable[[Column], Column], b_pattern: str = NUM) -> Column:
    """``then`` of the product of two numeric texts, rounded half away from zero to 2 places.

    The product is exact up to 8 and 6 decimals. Where whole parts are very long, it keeps 6 decimals.
    """
    exact = guarded_cast(a, NUM, "decimal(22,8)") * guarded_cast(b, b_pattern, "decimal(15,6)")
    wide = F.try_multiply(guarded_cast(a, NUM, "decimal(28,8)"), guarded_cast(b, b_pattern, "decimal(28,6)"))
    return F.coalesce(*[F.round(then(product), 2).try_cast("decimal(38,2)") for product in (exact, wide)])


def row_digest(columns: Sequence[str]) -> Column:
    """128 bits that equal rows share and unequal rows don't in practice; NULL is a value of its own."""
    values = [*columns, F.array(*[F.col(name).isNull() for name in columns])]
    return F.struct(F.xxhash64(*values), F.xxhash64(F.lit(1), *values))


def div0(a: Column, b: Column) -> Column:
    """a / b as a double, or 0 when b is 0 or NULL (dashboard measure convention); NULL when only a is NULL."""
    b = b.cast("double")
    return F.when(F.coalesce(b, F.lit(0.0)) == 0, F.lit(0.0)).otherwise(F.try_divide(a.cast("double"), b))


def nulls_last_key(*cols: str | Column) -> list[Column]:
    """Struct fields whose ascending order puts NULL after every value, column by column."""
    out: list[Column] = []
    for col in cols:
        col = c(col)
        out.extend([col.isNull(), col])
    return out


def count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))
