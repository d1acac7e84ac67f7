"""Strict number conversion for the typed layers.

Money is ``decimal(28, 9)``: nine decimals, rounded half away from zero.
Subtraction and ``* 0.45`` on ``decimal(38, 9)`` would drop to eight decimals
under Spark's precision rules, while 28 digits keep all nine.

A value that is not valid number text fails the job with a clear message
instead of becoming NULL, so no sale is silently priced from junk.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType

MONEY = DecimalType(28, 9)
TOTAL = DecimalType(38, 9)

# Valid integer text: an optional sign, then ASCII digits, nothing else.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Valid decimal text: an optional sign, ASCII digits with at most one point
# and at least one digit, nothing else.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def is_valid_integer(text: Column) -> Column:
    return text.rlike(INTEGER_PATTERN)


def is_valid_decimal(text: Column) -> Column:
    return text.rlike(DECIMAL_PATTERN)


def _strict(text: Column, valid: Column, target, what: str, field: str) -> Column:
    message = F.concat(F.lit(f"invalid {what} text in {field}: '"), text, F.lit("'"))
    return F.when(text.isNull(), F.lit(None).cast(target)).when(valid, text.cast(target)).otherwise(
        F.raise_error(message).cast(target)
    )


def to_int(text: Column, field: str = "value") -> Column:
    """Integer text to a 64-bit integer; invalid text fails the job."""
    return _strict(text, is_valid_integer(text), LongType(), "integer", field)


def to_money(text: Column, field: str = "value") -> Column:
    """Decimal text to ``MONEY``, rounded half away from zero; invalid text fails the job."""
    return _strict(text, is_valid_decimal(text), MONEY, "decimal", field)


def as_money(value: Column) -> Column:
    """Round a decimal expression to ``MONEY`` (half away from zero)."""
    return value.cast(MONEY)
