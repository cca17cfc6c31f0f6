"""Column expressions for parsing CSV records whose schema varies by row.

``from_csv`` requires a single schema for all rows, but each history file has its own header.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
)

from tickstrata.functions.text import DECIMAL_PATTERN, is_full_match

_QUOTED_FIELD_PATTERN = r'"((?:[^"]++|"")*+)"?'
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
# Matches a record, excluding its line terminator. Behaves the same in Java and Python.
RECORD_PATTERN = rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def split_csv_record(line: Column) -> Column:
    """Split a record on unquoted commas. An unterminated quoted field extends to the end of the record."""
    quote_aware_fields = regexp_extract_all(
        concat(lit(","), line), lit(rf",((?:{_QUOTED_FIELD_PATTERN})?[^,]*+)"), 1
    )
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ","))


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a raw field and unescape doubled quotes inside them."""
    unescaped = replace(
        regexp_extract(field, rf"\A{_QUOTED_FIELD_PATTERN}", 1), lit('""'), lit('"')
    )
    suffix = regexp_replace(field, rf"\A{_QUOTED_FIELD_PATTERN}", "")
    return when(field.startswith('"'), concat(unescaped, suffix)).otherwise(field)


def parse_csv_number(field: Column) -> Column:
    """Parse a decimal, NaN or infinity. A plain cast would also accept ``1d``, ``inf`` or ``0x1p3``."""
    is_numeric = is_full_match(field, rf" *+(?:{DECIMAL_PATTERN}|NaN|[+-]?Infinity) *+")
    return when(is_numeric, field.try_cast("double"))
