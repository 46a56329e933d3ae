"""Lossless type casts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    ShortType,
    StringType,
    TimestampNTZType,
)

# Number of decimal digits in the maximum value of each integral type.
_INTEGER_PRECISION = {ByteType(): 3, ShortType(): 5, IntegerType(): 10, LongType(): 19}


def try_cast_lossless(value: Column, source: DataType, target: DataType) -> Column:
    """Cast a value to the target type, returning null on overflow, rounding or truncation."""
    result = value.try_cast(target)
    if is_lossless_cast(source, target):
        return result
    if not isinstance(source, StringType):
        return F.when(result.try_cast(source) == value, result)
    if isinstance(target, IntegralType):
        # Allow only space padding: Spark's cast also trims tabs, newlines and other control characters.
        return F.when(value.rlike(r"\A *[+-]?\d+ *\z"), result)
    if isinstance(target, DecimalType):
        return F.when(
            value.rlike(rf"\A *[+-]?\d*(\.\d{{0,{target.scale}}}0*)? *\z"), result
        )
    return result


def is_lossless_cast(source: DataType, target: DataType) -> bool:
    """Return whether every value of the source type casts to the target type without loss."""
    if source.simpleString() == target.simpleString() or isinstance(source, NullType):
        return True
    match source, target:
        case _, StringType():
            string_safe_types = NumericType | BooleanType | DateType | TimestampNTZType
            return isinstance(source, string_safe_types)
        case IntegralType(), IntegralType():
            return _INTEGER_PRECISION[source] <= _INTEGER_PRECISION[target]
        case IntegralType(), DecimalType():
            return _INTEGER_PRECISION[source] <= target.precision - target.scale
        case DecimalType(), DecimalType():
            return (
                0 <= target.scale - source.scale <= target.precision - source.precision
            )
    return (source, target) == (FloatType(), DoubleType())
