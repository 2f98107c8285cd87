"""Detect and repair stored values corrupted by spreadsheets and type inference."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    left,
    length,
    lit,
    octet_length,
    overlay,
    regexp_replace,
    repeat,
    replace,
    substring_index,
    upper,
    when,
)

from firmframe.functions.text import empty_to_null, first_match, is_full_match

PIB_LENGTH = 8

# Mobile prefixes with the leading zero missing.
_MOBILE_PREFIX_PATTERN = r"\A(?:67|68|69)"

# ASCII transliterations of letters with diacritics.
DIACRITIC_REPLACEMENTS = {
    "č": "c",
    "ć": "c",
    "đ": "dj",
    "š": "s",
    "ž": "z",
    "Č": "C",
    "Ć": "C",
    "Đ": "Dj",
    "Š": "S",
    "Ž": "Z",
}


def repair_pib(pib: Column) -> Column:
    """Truncate at the first dot and left-pad to eight characters, inserting zeros after any sign."""
    integer_part = substring_index(pib, ".", 1)
    padding = repeat(lit("0"), PIB_LENGTH - length(integer_part))
    pad_position = when(pib.startswith("+") | pib.startswith("-"), 2).otherwise(1)
    return when(pib != "", overlay(integer_part, padding, pad_position, 0))


def _strip_float_suffix(value: Column) -> Column:
    return when(value.endswith(".0"), left(value, length(value) - 2)).otherwise(value)


def repair_phone(phone: Column) -> Column:
    """Strip one trailing '.0' and restore the leading zero of a mobile number."""
    return empty_to_null(
        regexp_replace(_strip_float_suffix(phone), _MOBILE_PREFIX_PATTERN, "0$0")
    )


def repair_activity_code(code: Column) -> Column:
    """Strip one trailing '.0'."""
    return empty_to_null(_strip_float_suffix(code))


def fold_letters(text: Column) -> Column:
    """Transliterate the ten local letters with diacritics to ASCII, leaving other characters unchanged."""
    transliterated = text
    for letter, replacement in DIACRITIC_REPLACEMENTS.items():
        transliterated = replace(transliterated, lit(letter), lit(replacement))
    is_ascii = octet_length(text) == length(text)
    return when(~is_ascii, transliterated).when(text != "", text)


def name_key(name: Column) -> Column:
    """Normalize a name to uppercase ASCII letters and digits."""
    return upper(regexp_replace(fold_letters(name), "[^A-Za-z0-9]", ""))


def pib_is_damaged(pib: Column) -> Column:
    return (pib != "") & (pib.contains(".") | (length(pib) != PIB_LENGTH))


def phone_is_damaged(phone: Column) -> Column:
    return phone.contains(".0") | phone.rlike(_MOBILE_PREFIX_PATTERN)


def activity_code_is_damaged(code: Column) -> Column:
    return code.contains(".0")


def has_diacritics(text: Column) -> Column:
    return text.rlike(f"[{''.join(DIACRITIC_REPLACEMENTS)}]")


def is_valid_pib(pib: Column) -> Column:
    """Return whether the value is exactly eight ASCII digits; false for null."""
    return pib.isNotNull() & is_full_match(pib, f"[0-9]{{{PIB_LENGTH}}}")


def padded_activity_code(code: Column) -> Column:
    """Restore the leading zero of a three-digit code, leaving other values unchanged."""
    return regexp_replace(code, r"\A[0-9]{3}\z", "0$0")


def parse_revenue(text: Column) -> Column:
    """Parse a plain decimal, rounding to two places with ties away from zero; null if invalid."""
    number = first_match(text, r"\A(-?[0-9]{1,15}(?:\z|\.[0-9]{1,3}))[0-9]*+\z", 1)
    return number.cast("decimal(18,2)")


def parse_employees(text: Column) -> Column:
    """Parse an integer of up to nine digits with an optional '.0' suffix; null if invalid."""
    return first_match(text, r"\A([0-9]{1,9})(?:\.0)?\z", 1).cast("int")
