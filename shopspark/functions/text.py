"""Text expressions: white-space trimming, search terms and pattern matching.

Everything here builds ordinary Spark ``Column`` expressions, so the work runs
inside whole-stage code generation. Search terms come from request
parameters, so they are split and translated on the driver, once per query.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that browser-side white-space trimming and splitting remove:
# ASCII white space, no-break space, ogham space, the U+2000..U+200A spaces,
# line and paragraph separators, narrow no-break space, medium mathematical
# space, ideographic space and the byte-order mark.
JS_WHITESPACE = ("\t\n\x0b\x0c\r \u00a0\u1680"
                 "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
                 "\u2028\u2029\u202f\u205f\u3000\ufeff")

_WS_CLASS = "[" + "".join(f"\\x{{{ord(c):04X}}}" for c in JS_WHITESPACE) + "]"
_EDGE_WS = f"^{_WS_CLASS}+|{_WS_CLASS}+$"
_SPLIT_RE = re.compile("[" + re.escape(JS_WHITESPACE) + "]+")

# At most this many search terms are used; later ones are ignored.
MAX_SEARCH_TERMS = 8


def trim_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode spaces included.

    Spark's ``trim`` removes only the ASCII space, so this is a regex.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGE_WS, "")


def search_terms(search: str | None, limit: int = MAX_SEARCH_TERMS) -> list[str]:
    """Split a search text on runs of white space, drop empties, keep ``limit``."""
    if search is None:
        return []
    return [p for p in _SPLIT_RE.split(search) if p][:limit]


def search_terms_of(col: Column | str, limit: int = MAX_SEARCH_TERMS) -> Column:
    """``search_terms`` for a column of search texts; NULL stays NULL."""
    return F.slice(F.filter(F.split(col, _WS_CLASS + "+"), lambda term: term != ""), 1, limit)


def like_to_regex(pattern: str) -> str:
    """Translate a LIKE pattern into an equivalent Java regex.

    ``%`` matches any run of characters, ``_`` exactly one, a backslash makes
    the next character literal and a trailing lone backslash is ignored.
    Everything else is literal. The regex is case-insensitive per character
    in every script (Cyrillic folds, 'ё' and 'е' stay different) and lets
    wildcards cross line breaks.
    """
    out = ["(?s)(?iu)"]
    i = 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "\\":
            if i + 1 < len(pattern):
                out.append(_literal(pattern[i + 1]))
            i += 2
            continue
        if ch == "%":
            out.append(".*")
        elif ch == "_":
            out.append(".")
        else:
            out.append(_literal(ch))
        i += 1
    return "".join(out)


def _literal(ch: str) -> str:
    return f"\\x{{{ord(ch):X}}}"


def contains_like(col: Column | str, pattern: str) -> Column:
    """True when ``col`` contains a match of the LIKE ``pattern``, ignoring case.

    NULL when ``col`` is NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(like_to_regex(pattern))
