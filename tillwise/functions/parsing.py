"""Strict parsers for string columns in exports. Each returns null unless the value matches its format exactly.

A plain cast is too lenient: it trims whitespace and accepts values such as ``7.00E+12`` and ``2020-1-5``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def empty_as_null(column: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(column, F.lit(""))


def parse_date(column: str) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return _parse(column, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}", "date")


def parse_id(column: str) -> Column:
    """Parse 1 to 18 digits as a bigint."""
    return _parse(column, "[0-9]{1,18}", "bigint")


def parse_code(column: str) -> Column:
    """Parse 1 to 9 digits as an int."""
    return _parse(column, "[0-9]{1,9}", "int")


def parse_amount(column: str) -> Column:
    """Parse plain decimal notation as a double: digits with an optional minus sign and fractional part."""
    return _parse(column, r"-?[0-9]+(?:\.[0-9]+)?", "double")


def _parse(column: str, pattern: str, data_type: str) -> Column:
    # Anchor with \z because $ would accept a trailing newline.
    return F.when(
        F.col(column).rlike(rf"\A{pattern}\z"), F.col(column).try_cast(data_type)
    )
