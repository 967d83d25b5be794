"""Regular expressions for validating field formats in extracts.

Casts alone are too lenient: they accept ``1e3``, ``+5`` or ``2024-3``. The patterns also check
numeric ranges and calendar dates, so a single match validates a whole line. Per-field checks would
generate a Java method too large for the JVM to compile, and run many times slower.
"""

import re

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
    VarcharType,
)

from starkiln.schemas import ColumnTypes

_DAYS_1_TO_28 = "(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])"
_DAYS_29_TO_30 = "(?:0[13-9]|1[0-2])-(?:29|30)"
_DAY_31 = "(?:0[13578]|1[02])-31"
_MULTIPLE_OF_FOUR = "(?:0[48]|[2468][048]|[13579][26])"
_LEAP_DAY = f"(?:[0-9]{{2}}{_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00)-02-29"

DATE = (
    f"(?:(?!0000)[0-9]{{4}}-(?:{_DAYS_1_TO_28}|{_DAYS_29_TO_30}|{_DAY_31})|{_LEAP_DAY})"
)
TIME = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def line_pattern(columns: ColumnTypes, sep: str) -> str:
    """Build a regex for lines with one field per column, each empty or valid for its type."""
    escaped_sep = re.escape(sep)
    fields = [
        f"(?:{_value_pattern(data_type, escaped_sep)}|)"
        for data_type in columns.values()
    ]
    # Atomic groups prevent backtracking into earlier fields, which keeps matching linear.
    return (
        r"\A"
        + "".join(f"(?>{field}{escaped_sep})" for field in fields[:-1])
        + fields[-1]
        + r"\z"
    )


def _value_pattern(data_type: DataType, escaped_sep: str) -> str:
    match data_type:
        case VarcharType():
            return f"[^{escaped_sep}]{{1,{data_type.length}}}+"
        case StringType():
            return f"[^{escaped_sep}]++"
        case IntegerType():
            return _integer_pattern(bits=32)
        case LongType():
            return _integer_pattern(bits=64)
        case DecimalType():
            fraction = (
                rf"(?:\.[0-9]{{1,{data_type.scale}}})?" if data_type.scale else ""
            )
            return f"-?[0-9]{{1,{data_type.precision - data_type.scale}}}{fraction}"
        case DateType():
            return DATE
        case TimestampNTZType():
            return f"{DATE}(?: {TIME})?"
    raise TypeError(f"extracts cannot carry {data_type.simpleString()} fields")


def _integer_pattern(bits: int) -> str:
    """Build a regex for signed integers of the given bit width.

    A number is below the limit if it has fewer digits or its first differing digit is lower.
    """
    limit = str(2 ** (bits - 1))
    in_range_patterns = [f"[0-9]{{1,{len(limit) - 1}}}"] + [
        f"{limit[:index]}[0-{int(digit) - 1}][0-9]{{{len(limit) - index - 1}}}"
        for index, digit in enumerate(limit)
        if digit != "0"
    ]
    return f"-?0*(?:{'|'.join(in_range_patterns)})|-0*{limit}"
