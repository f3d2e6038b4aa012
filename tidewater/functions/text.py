"""Text cleaning expressions, all built from Spark's own string functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters after which title case starts a new word (besides whitespace).
# An apostrophe is deliberately absent: O'HARA becomes O'hara.
WORD_DELIMITERS = r"""!?@"^#$&~_,.:;+\-*%/|\\\[\](){}<>"""
_WORD_SPLIT = r"(?<=[\s" + WORD_DELIMITERS + r"])"

# Sales regions by upper-cased country name; anything else is OTHER.
REGION_COUNTRIES = {
    "NA": ("USA", "CANADA"),
    "EMEA": ("DENMARK", "FINLAND", "FRANCE", "GERMANY", "NORWAY", "SPAIN", "SWEDEN", "UK"),
    "APAC": ("AUSTRALIA", "HONG KONG", "JAPAN", "SINGAPORE"),
}
OTHER_REGION = "OTHER"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Strip leading and trailing spaces; an empty result becomes NULL."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def clean_upper(c: Column | str) -> Column:
    """Clean, then upper-case with Unicode rules (ß becomes SS)."""
    return F.upper(clean_text(c))


def title_case(c: Column | str) -> Column:
    """Clean, lower-case, then capitalize the first letter of every word.

    A word starts at the beginning or after whitespace or a delimiter, but not
    after an apostrophe: ``JEAN-LUC o'hara`` becomes ``Jean-Luc O'hara``.
    Spark's ``initcap`` only breaks on spaces, so words are split after each
    delimiter with a look-behind, capitalized, and joined back losslessly.
    """
    words = F.split(F.lower(clean_text(c)), _WORD_SPLIT)
    capitalized = F.transform(
        words, lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.substring(w, 2, 1 << 30)))
    return F.array_join(capitalized, "")


def region_of(country: Column | str) -> Column:
    """Sales region of an already upper-cased country name."""
    c = _col(country)
    expr = None
    for region, names in REGION_COUNTRIES.items():
        cond = c.isin(*names)
        expr = F.when(cond, F.lit(region)) if expr is None else expr.when(cond, F.lit(region))
    return expr.otherwise(F.lit(OTHER_REGION))


def full_name(first: Column | str, last: Column | str) -> Column:
    """First and last name joined by a space; NULL if either is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))
