"""Lenient numeric parsing for log fields. Each function takes the name of a string column, quoted as in SQL.

Valid input is an ASCII decimal with an optional sign, fraction, exponent and surrounding spaces.
Anything else becomes null. Plain casts are unsuitable: they raise errors in ANSI mode, accept strings such as
``NaN`` or ``1f``, and can round long fractions up to the next integer.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

MAX_EPOCH_DIGITS = 12

_NUMBER = r"r'\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z'"


def _plain_number_pattern(max_digits: int) -> str:
    """Build the fast-path regex, which matches nearly all real values: digits with an optional fraction."""
    return rf"r'\A[0-9]{{1,{max_digits}}}+(?:\.[0-9]*+)?\z'"


def truncate_to_bigint(text: str, max_digits: int) -> Column:
    """Truncate the number toward zero as BIGINT. Return null if it has more than ``max_digits`` (up to 14) digits.

    Uncommon notations are cast to double first. If that rounds up to the next integer, its digits are no longer
    a prefix of the input's digits, and it is scaled down slightly before truncation.
    """
    double_sql = f"try_cast({text} AS double)"
    text_digits = f"trim(LEADING ' +-0' FROM replace({text}, '.'))"
    double_digits = f"trim(BOTH '-0' FROM string(try_cast({double_sql} AS bigint)))"
    truncated_sql = f"try_cast({double_sql} * if(startswith({text_digits}, {double_digits}), 1, 1 - 1e-15) AS bigint)"
    return expr(f"""
        CASE WHEN {text} RLIKE {_plain_number_pattern(max_digits)} THEN bigint(substring_index({text}, '.', 1))
             WHEN {text} RLIKE {_NUMBER} THEN bigint(try_cast({truncated_sql} AS decimal({max_digits}, 0)))
        END
    """)


def status_code(text: str) -> Column:
    """Parse an HTTP status as INT: ``'200.7'`` becomes 200, and values that overflow 32 bits become null."""
    return truncate_to_bigint(text, 10).try_cast("int")


def epoch_second(text: str) -> Column:
    """Parse epoch seconds, truncating any fraction. Epoch milliseconds exceed the digit limit and become null."""
    return truncate_to_bigint(text, MAX_EPOCH_DIGITS)


def finite_number(text: str, data_type: str = "float") -> Column:
    """Parse the number as the nearest FLOAT or DOUBLE. Return null if it overflows that type."""
    cast_sql = f"try_cast({text} AS {data_type})"
    return expr(f"""
        CASE WHEN {text} RLIKE {_plain_number_pattern(38)} OR ({text} RLIKE {_NUMBER} AND abs({cast_sql}) < double('inf'))
             THEN {cast_sql}
        END
    """)
