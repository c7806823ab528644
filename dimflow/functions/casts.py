"""Lenient key casts between the text keys of files and integer fact keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A signed decimal integer, nothing else.
SIGNED_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Only decimal digits: how a stored address key must look to match a fact.
DIGITS_PATTERN = r"^[0-9]+\z"


def lenient_bigint(text: Column) -> Column:
    """The 64-bit integer a text value spells, or NULL; never an error.

    Surrounding spaces are trimmed; what remains must be an optional sign
    and digits within the 64-bit range.
    """
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(SIGNED_INTEGER_PATTERN), trimmed.try_cast("bigint"))


def digits_key(text: Column) -> Column:
    """The integer join key of a text id: trimmed, then digits only.

    An id with a letter prefix or a sign matches no fact row.
    """
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(DIGITS_PATTERN), trimmed.try_cast("bigint"))


def lenient_int(text: Column) -> Column:
    """The 32-bit integer a text score spells after trimming, else NULL."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(SIGNED_INTEGER_PATTERN), trimmed.try_cast("int"))
