"""Text helpers shared by the JSON and CSV readers."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import translate

# A decimal number with an optional sign and exponent.
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def is_full_match(text: Column, pattern: str) -> Column:
    """Return true if the pattern matches the entire string; ``$`` would allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, so Unicode lookalikes never match a field name."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
