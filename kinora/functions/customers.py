"""Customer references and typed purchase values parsed from upload text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts the upload files use for "no customer", compared after trimming blanks.
MISSING_MARKERS = ["NA", "NaN", "nan", "N/A", "NULL", "null", "None", "<NA>", "#N/A"]

DECIMAL_PATTERN = "^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$"
INTEGER_PATTERN = "^[+-]?[0-9]+$"
TIMESTAMP_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _strip_blanks(text: Column) -> Column:
    return F.trim(text)


def is_missing_ref(ref: Column) -> Column:
    """True for NULL, blank, or a missing marker such as NA or NaN."""
    stripped = _strip_blanks(ref)
    return ref.isNull() | (stripped == F.lit("")) | stripped.isin(MISSING_MARKERS)


def is_decimal_text(text: Column) -> Column:
    """True when the text, blanks aside, is a plain decimal number."""
    return _strip_blanks(text).rlike(DECIMAL_PATTERN)


def customer_id_from_ref(ref: Column) -> Column:
    """Integer part of a numeric reference as plain integer text: 12873.0 -> 12873.

    Truncates toward zero and drops leading zeros, like converting the number
    to an integer; exact for any length of digits.  Non-numeric text gives NULL.
    """
    stripped = _strip_blanks(ref)
    digits = F.regexp_extract(stripped, "^[+-]?0*([0-9]*)", 1)
    long_value = (
        F.when(digits == F.lit(""), F.lit("0"))
        .when(stripped.startswith("-"), F.concat(F.lit("-"), digits))
        .otherwise(digits)
    )
    # Nearly all numbers fit 64 bits, and need no second pattern.
    value = F.substring_index(stripped, ".", 1).try_cast("long").cast("string")
    return F.when(stripped.rlike(DECIMAL_PATTERN), F.coalesce(value, long_value))


def parse_quantity(text: Column) -> Column:
    """Integer quantity, or NULL when the text is not an integer that fits."""
    stripped = _strip_blanks(text)
    return F.when(stripped.rlike(INTEGER_PATTERN), stripped.try_cast("int"))


def parse_invoice_time(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` without zone to TIMESTAMP_NTZ, NULL when invalid."""
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_unit_price(text: Column) -> Column:
    """Decimal price text to the nearest single-precision float, NULL when invalid."""
    return F.when(is_decimal_text(text), _strip_blanks(text).try_cast("float"))


def float_to_double_exact(price: Column) -> Column:
    """Widen FLOAT to DOUBLE through its shortest decimal text: 2.55f -> 2.55, not 2.5499999523.

    Below 65536 at most one number of whole cents has a given float, and it is
    the shortest one then; so only other prices need the text.
    """
    wide = price.cast("double")
    cents = F.rint(wide * 100) / 100
    whole = (F.abs(wide) < 65536) & (cents.cast("float") == price)
    return F.when(whole, cents).otherwise(price.cast("string").cast("double"))
