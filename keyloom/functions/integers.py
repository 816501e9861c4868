"""Strict integer parsing for text fields.

Accepted syntax is an optional sign followed by ASCII digits, with a value that fits
in a signed 64-bit integer.  Anything else (empty, spaces, decimals, letters, values
beyond 64 bits) is rejected.  Narrowing keeps the low 32 bits as two's complement,
so '2147483648' becomes -2147483648 and '4294967297' becomes 1.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1


def parse_long(text: Column) -> Column:
    """The 64-bit value of a strictly formatted integer text, NULL when it is not one."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("long"))


def wrap_int32(value: Column) -> Column:
    """Low 32 bits of a bigint as a signed int (two's complement wrap-around)."""
    return F.shiftright(F.shiftleft(value, 32), 32).cast("int")


def outside_int32(value: Column) -> Column:
    return (value < F.lit(INT32_MIN)) | (value > F.lit(INT32_MAX))
