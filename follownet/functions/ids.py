"""Parsing account ids out of text, entirely as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed around ids and lines: every code point from U+0000 to
# U+0020 (control characters and the space), as text files leave them.
BLANK_CHARACTERS = "".join(chr(code) for code in range(0x21))

# A usable id: an optional sign followed by ASCII digits; leading zeros allowed.
ID_PATTERN = r"^[+-]?[0-9]+$"


def trim_blank(col: Column | str) -> Column:
    """Trim control characters and spaces (U+0000..U+0020) from both ends."""
    return F.trim(F.col(col) if isinstance(col, str) else col, F.lit(BLANK_CHARACTERS))


def parse_id(col: Column | str, trimmed: bool = False) -> Column:
    """The signed 64-bit id in ``col``, or NULL when the text is not one.

    Words, decimals, exponents, full-width digits and values beyond the
    64-bit range all give NULL; ``try_cast`` never raises under ANSI mode.
    """
    text = F.col(col) if isinstance(col, str) else col
    if not trimmed:
        text = trim_blank(text)
    return F.when(text.rlike(ID_PATTERN), text.try_cast("bigint"))
