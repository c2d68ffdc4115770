"""Text cleaning expressions.

"Whitespace" here means Unicode white space, as Python's ``str.strip`` and
Rust's regex ``\\s`` treat it; Java regexes need the ``(?U)`` flag for that,
otherwise U+00A0 and friends survive. SQL-style ``trim`` removes only the
ASCII space, which is what the staging layer wants.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters, trimmed from both ends by unicode_strip.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Any run of Unicode white space.
_WS_RUN = r"(?U)\s+"
# DOI resolver prefixes removed during normalization, applied in this order.
DOI_URL_PREFIX = r"^(https?://)?(dx\.)?doi\.org/"
DOI_SCHEME_PREFIX = r"^doi:"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unicode_strip(c) -> Column:
    """Remove Unicode white space at both ends (null stays null), without a regular expression."""
    return F.btrim(_col(c), F.lit(UNICODE_WHITESPACE))


def collapse_whitespace(c) -> Column:
    """Replace each run of Unicode white space by one ASCII space."""
    return F.regexp_replace(_col(c), _WS_RUN, " ")


def clean_text(c) -> Column:
    """Collapse white space runs, then strip both ends."""
    return unicode_strip(collapse_whitespace(c))


def space_trim(c) -> Column:
    """SQL ``trim``: remove ASCII spaces (U+0020) only, keeping tabs and no-break spaces."""
    return F.trim(_col(c))


def bare_doi(c) -> Column:
    """Strip, lowercase, drop a resolver URL, then drop ``doi:``; space after the prefix stays."""
    s = F.lower(unicode_strip(c))
    s = F.regexp_replace(s, DOI_URL_PREFIX, "")
    return F.regexp_replace(s, DOI_SCHEME_PREFIX, "")


def normalize_doi(c) -> Column:
    """Canonical DOI text: strip, lowercase, drop a resolver URL, drop ``doi:``, strip again.

    No syntax check is made; ``doi:https://doi.org/x`` keeps its inner URL
    because the URL prefix is only looked for before the ``doi:`` one.
    """
    return unicode_strip(bare_doi(c))
