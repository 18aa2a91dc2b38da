"""Amounts in whole won."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .strings import WS, is_blank

# A plain decimal number: optional sign, ASCII digits, optional fraction, white space around.
DECIMAL_TEXT = rf"^{WS}*([+-]?)(\d+\.?\d*|\.\d+){WS}*$"


def amount_ok(c: Column) -> Column:
    """True when the text is blank or a plain decimal number."""
    return is_blank(c) | c.rlike(DECIMAL_TEXT)


def won(c: Column) -> Column:
    """Whole won of a numeric text, truncated toward zero; null when blank or not a number.

    Truncation takes the integer digits as written, so it is exact for any length of
    fraction, and ``0`` stays 0.
    """
    sign = F.regexp_extract(c, DECIMAL_TEXT, 1)
    number = F.regexp_extract(c, DECIMAL_TEXT, 2)
    whole = F.regexp_extract(number, r"^(\d*)", 1)
    digits = F.when(whole == "", F.lit("0")).otherwise(whole)
    return F.when(~is_blank(c) & c.rlike(DECIMAL_TEXT), F.concat(sign, digits).try_cast("long"))


def first_number(c: Column) -> Column:
    """The first run of digits and commas in prose, commas dropped, as a whole number.

    Units are ignored, so ``최대 5억원`` gives 5. No run, or a run without a digit, gives null.
    """
    run = F.regexp_extract(c, r"[\d,]+", 0)
    digits = F.regexp_replace(run, ",", "")
    return F.when(digits != "", digits.try_cast("long"))
