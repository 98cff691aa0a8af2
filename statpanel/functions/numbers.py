"""Strict number parsing for report cells.

A report cell either is null (a missing marker) or must be a plain decimal
number; anything else stops the job with an error naming the bad text, instead
of silently becoming null. The checks are native expressions
(``rlike`` + ``raise_error``), so they run on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,3)"

# A plain decimal number: optional sign, digits, optionally '.' and digits.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# The same without a fraction other than zero, for counts and years.
WHOLE_NUMBER = r"^[+-]?[0-9]+(\.0+)?$"


def is_plain_number(text: Column) -> Column:
    return text.rlike(PLAIN_NUMBER)


def _strict(text: Column, what: str, cast_to: str, pattern: str = PLAIN_NUMBER) -> Column:
    bad = F.raise_error(F.concat(F.lit(f"cannot parse {what}: '"), text, F.lit("'")))
    return (
        F.when(text.isNull(), F.lit(None).cast(cast_to))
        .when(text.rlike(pattern), text.cast("decimal(38,10)").cast(cast_to))
        .otherwise(bad.cast(cast_to))
    )


def parse_money(text: Column) -> Column:
    """Thousands of euros as decimal(18,3); null stays null, bad text fails."""
    return _strict(text, "amount", MONEY)


def parse_count(text: Column) -> Column:
    """A head count as bigint; null stays null, bad text and fractions fail."""
    return _strict(text, "count", "bigint", WHOLE_NUMBER)


def parse_int(text: Column) -> Column:
    """A year or other small integer; null stays null, bad text and fractions fail."""
    return _strict(text, "integer", "int", WHOLE_NUMBER)


def parse_flagged_year(text: Column) -> Column:
    """'2022*' (a provisional year) reads as 2022: every '*' is removed first."""
    return parse_int(F.replace(text, F.lit("*"), F.lit("")))


def decimal_comma(text: Column) -> Column:
    """'12,5' becomes '12.5'; there are no thousands separators."""
    return F.replace(text, F.lit(","), F.lit("."))


def parse_decimal_comma(text: Column) -> Column:
    """A decimal-comma quantity or percentage as double; bad text fails."""
    return _strict(decimal_comma(text), "decimal-comma number", "double")
