"""Parse typed values from CSV fields or JSON values. All functions take and return SQL strings.

Numbers are treated as decimals: 790.0 is a valid integer, but 790.5 is not. NaN becomes null. Every
string cast is guarded by a regex, because Spark's casts are too lenient and slow on invalid input.
"""

from __future__ import annotations

_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]{1,3})?\z"
_PLAIN_INTEGER_PATTERN = r"^[+-]?[0-9]+(\.0*)?\z"
_ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

NOT_A_NUMBER = "NaN"


def is_number_sql(text: str) -> str:
    return f"({text} RLIKE r'{_NUMBER_PATTERN}')"


def is_integer_sql(text: str) -> str:
    """Check that a numeric string is a whole number, such as 790, 790.0 or 7.9E2."""
    mantissa = f"regexp_extract({text}, '[0-9.]+', 0)"
    scale = f"length(split_part({mantissa}, '.', 2))"
    digits = f"replace({mantissa}, '.')"
    significant_digits = f"trim(TRAILING '0' FROM {digits})"
    exponent = f"coalesce(try_cast(regexp_extract({text}, '[eE](.*)', 1) AS INT), 0)"
    trailing_zeros = f"length({digits}) - length({significant_digits})"
    return f"({significant_digits} = '' OR {exponent} + {trailing_zeros} >= {scale})"


def try_cast_sql(text: str, spark_type: str) -> str:
    """Cast `text` to `spark_type`, or null if invalid or out of range. Decimals round half up."""
    if spark_type == "STRING":
        return text
    if spark_type in ("INT", "BIGINT"):
        return (
            f"CASE WHEN {text} RLIKE r'{_PLAIN_INTEGER_PATTERN}'"
            f" THEN try_cast(substring_index({text}, '.', 1) AS {spark_type})"
            f" WHEN {is_number_sql(text)} AND {is_integer_sql(text)}"
            f" THEN try_cast(try_cast({text} AS DECIMAL(38,0)) AS {spark_type}) END"
        )
    if spark_type == "DATE":
        is_valid = f"{text} RLIKE r'{_ISO_DATE_PATTERN}'"
    elif spark_type == "DOUBLE":
        is_valid = f"{is_number_sql(text)} AND abs(try_cast({text} AS DOUBLE)) < DOUBLE('Infinity')"
    else:
        is_valid = is_number_sql(text)
    return f"CASE WHEN {is_valid} THEN try_cast({text} AS {spark_type}) END"
