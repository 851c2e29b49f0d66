"""Text helpers."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    call_function,
    coalesce,
    col,
    concat_ws,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    translate,
    trim,
    try_url_decode,
    when,
)

# Characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)
_TOKEN_PATTERN = r"[\p{L}\p{Nd}_-]+"


def strip(text: Column | str) -> Column:
    """Trim leading and trailing whitespace."""
    return btrim(text, lit(WHITESPACE))


def is_not_blank(text: Column | str) -> Column:
    """Return whether the text contains a non-whitespace character."""
    return strip(text) != ""


def blank_to_null(text: Column) -> Column:
    """Replace empty or whitespace-only strings with null."""
    return when(is_not_blank(text), text)


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def string_array_literal(values: Sequence[str]) -> Column:
    """Build an ``array<string>`` literal, which may be empty."""
    return lit(list(values)).cast("array<string>")


def words(text: Column) -> Column:
    """Split the text on whitespace."""
    return regexp_extract_all(text, lit(r"(?U)\S+"), 0)


def tokens(text: Column) -> Column:
    """Tokenise the text into maximal runs of letters, digits, ``-`` and ``_``."""
    return regexp_extract_all(text, lit(_TOKEN_PATTERN), 0)


def ascii_upper(text: Column) -> Column:
    """Convert only ASCII letters to uppercase."""
    return translate(text, ascii_lowercase, ascii_uppercase)


def normalize_name(name: Column) -> Column:
    """Trim spaces, uppercase ASCII letters and strip leading zeros from all-digit names."""
    return regexp_replace(ascii_upper(trim(name)), r"\A(?=\d++\z)0+(?=\d)", "")


def file_stem(file_name: Column) -> Column:
    """Remove the last file extension if it consists of one to five word characters."""
    return regexp_replace(file_name, r"\.\w{1,5}\z", "")


def percent_decode(text: Column) -> Column:
    """Decode ``%xx`` escapes, preserving plus signs. Malformed input is returned unchanged."""
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)


def parse_decimal(text: Column, signed: bool = True) -> Column:
    """Parse plain decimal notation as a double; return null for any other input."""
    sign = "-?" if signed else ""
    return when(text.rlike(rf"\A{sign}\d+(\.\d+)?\z"), text.try_cast("double"))


def without_exponent(number: Column) -> Column:
    """Convert scientific notation to plain decimal. Strings with no exponent are unchanged."""
    expanded = call_function(
        "format_number", number.try_cast("double"), lit("0." + "#" * 340)
    )
    return when(number.rlike("[eE]"), expanded).otherwise(number)


def join_non_null(values: Column | str, separator: str = ",") -> Column:
    """Concatenate the non-null elements of an array; return an empty string for a null array."""
    column = col(values) if isinstance(values, str) else values
    return concat_ws(separator, column.cast("array<string>"))
