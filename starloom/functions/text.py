"""Text normalization for comparing dirty data."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    left,
    length,
    lit,
    lower,
    nullif,
    regexp_replace,
    replace,
    trim,
    when,
)

MIN_PHONE_DIGITS = 7


def folded(text: Column | str) -> Column:
    """Trim and lowercase text, returning null if the result is empty."""
    return nullif(lower(trim(text)), lit(""))


def normalize_phone(phone: Column | str) -> Column:
    """Strip non-digits from a phone number. Return null for placeholders (too short or a single repeated digit)."""
    digits = regexp_replace(phone, "[^0-9]", "")
    has_multiple_distinct_digits = replace(digits, left(digits, lit(1))) != ""
    return when(
        (length(digits) >= MIN_PHONE_DIGITS) & has_multiple_distinct_digits, digits
    )
