"""Column expressions shared by the operators.

Every expression here is a built-in Spark function, so it stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Anchored with \A and \z: Java's `$` would also accept a trailing line terminator.
NARROW_CODE = r"\AF[0-9]{3}\z"
BROAD_CODE = r"\AF[0-9]{2}\z"
# A plain decimal number: optional minus, digits, optional fraction.
PLAIN_NUMBER = r"\A-?[0-9]+(\.[0-9]+)?\z"
YEAR_TEXT = r"\A[0-9]{4}\z"

# Broad fields whose graduates form the numerator and the denominator of the
# orientation ratio: arts and humanities with social sciences, against natural
# sciences, information technology and engineering.
NUMERATOR_BROAD = ("F02", "F03")
DENOMINATOR_BROAD = ("F05", "F06", "F07")

# Mapping confidence, lowest first.
CONFIDENCE_ORDER = ("baja", "media", "alta")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rnd(x: str | Column, digits: int) -> Column:
    """Round half to even at ``digits`` places: rint(x * 10^d) / 10^d."""
    scale = float(10**digits)
    return F.rint(col(x) * F.lit(scale)) / F.lit(scale)


def safe_div(a: str | Column, b: str | Column) -> Column:
    """Division that yields NULL for a zero or NULL divisor."""
    return F.try_divide(col(a).cast("double"), col(b).cast("double"))


def plain_number(text: str | Column) -> Column:
    """Trimmed text as double when it is a plain decimal number, else NULL."""
    t = F.trim(col(text))
    return F.when(t.rlike(PLAIN_NUMBER), t.cast("double"))


def strict_year(text: str | Column, what: str = "time_period") -> Column:
    """Four-digit year text as int; any other value fails the job."""
    t = col(text)
    return F.when(t.rlike(YEAR_TEXT), t.cast("int")).otherwise(
        F.raise_error(F.concat(F.lit(f"{what} is not a year: "), F.coalesce(t, F.lit("NULL"))))
    ).cast("int")


def is_narrow(code: str | Column) -> Column:
    """True for a narrow field code (F plus three digits); NULL code gives False."""
    return F.coalesce(col(code).rlike(NARROW_CODE), F.lit(False))


def code_level(code: str | Column) -> Column:
    """'narrow' (F###), 'broad' (F##) or 'otro' (TOTAL, detailed, combined, NULL)."""
    c = col(code)
    return (
        F.when(c.rlike(NARROW_CODE), F.lit("narrow"))
        .when(c.rlike(BROAD_CODE), F.lit("broad"))
        .otherwise(F.lit("otro"))
    )


def broad_of(code: str | Column) -> Column:
    """Broad parent of a field code: its first three characters."""
    return F.substring(col(code), 1, 3)


def sum_or_zero(v: str | Column) -> Column:
    """Sum where a NULL value counts 0 (the sum of no rows stays NULL)."""
    return F.sum(F.coalesce(col(v), F.lit(0)))


def sum_when(cond: Column, v: str | Column, null_as_zero: bool = True) -> Column:
    """Conditional sum: NULL when no row meets ``cond``."""
    value = F.coalesce(col(v), F.lit(0)) if null_as_zero else col(v)
    return F.sum(F.when(cond, value))


def confidence_rank(c: str | Column) -> Column:
    """Position of a confidence value in baja < media < alta (0 when unknown)."""
    return F.array_position(F.array(*[F.lit(v) for v in CONFIDENCE_ORDER]), col(c))
