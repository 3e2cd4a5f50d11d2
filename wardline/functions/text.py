"""Text comparison under the hospital database's collation, and search terms.

Stored text keys are unique and ordered ignoring case, accents and trailing
spaces. Spark's ICU collation ``UNICODE_CI_AI_RTRIM`` gives the same equality
and works in joins, groupings and sorts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_COLLATION = "UNICODE_CI_AI_RTRIM"
SEARCH_COLLATION = "UNICODE_CI_AI"


def ci(col: str | Column) -> Column:
    """The column under the case-, accent- and trailing-space-insensitive collation."""
    return F.collate(F.col(col) if isinstance(col, str) else col, KEY_COLLATION)


def _has_wildcard(term: str) -> bool:
    i = 0
    while i < len(term):
        ch = term[i]
        if ch == "\\":
            i += 2
            continue
        if ch in "%_":
            return True
        i += 1
    return False


def _unescape(term: str) -> str:
    out, i = [], 0
    while i < len(term):
        if term[i] == "\\" and i + 1 < len(term):
            out.append(term[i + 1])
            i += 2
        else:
            out.append(term[i])
            i += 1
    return "".join(out)


def _like_pattern(term: str) -> str:
    """``%term%`` for ILIKE; a backslash escapes only ``%``, ``_`` and itself."""
    out, i = [], 0
    while i < len(term):
        ch = term[i]
        if ch == "\\" and i + 1 < len(term):
            nxt = term[i + 1]
            out.append("\\" + nxt if nxt in "%_\\" else nxt)
            i += 2
        elif ch == "\\":
            out.append("\\\\")
            i += 1
        else:
            out.append(ch)
            i += 1
    return "%" + "".join(out) + "%"


def search_match(columns: list[str], term: str | None) -> Column:
    """True when the term occurs inside any of the columns.

    An empty or NULL term matches everything. A term with an unescaped ``%``
    or ``_`` is an ILIKE pattern (case-insensitive, accents count); any other
    term is a plain substring compared ignoring case and accents. Spaces in
    the term are significant.
    """
    if term is None or term == "":
        return F.lit(True)
    if _has_wildcard(term):
        pattern = _like_pattern(term)
        preds = [F.col(c).ilike(pattern) for c in columns]
    else:
        needle = F.collate(F.lit(_unescape(term)), SEARCH_COLLATION)
        preds = [F.contains(F.collate(F.col(c), SEARCH_COLLATION), needle) for c in columns]
    out = preds[0]
    for p in preds[1:]:
        out = out | p
    return F.coalesce(out, F.lit(False))
