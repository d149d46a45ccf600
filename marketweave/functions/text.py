"""Text predicates used by catalog search."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Material classes and the words that name them (a class matches when one of its
# words appears with no ASCII letter directly before or after it).
MATERIAL_WORDS = {
    "leather": ["leather", "full[ -]?grain", "top[ -]?grain", "cowhide", "hide"],
    "faux leather": [r"(?:faux|vegan|synthetic)\s+leather", "pleather", "pu"],
    "velvet": ["velvet"],
    "linen": ["linen"],
    "fabric": ["fabric", "cloth", "textile", "upholstered"],
    "wood": ["wood", "wooden", "timber", "oak", "walnut", "pine"],
    "metal": ["metal", "steel", "iron", "aluminum", "aluminium"],
    "glass": ["glass"],
}


def material_pattern(material: str) -> str:
    words = "|".join(MATERIAL_WORDS[material])
    return rf"(?i)(?<![A-Za-z])(?:{words})(?![A-Za-z])"


def seat_pattern(n: int | None = None, any_count: bool = False) -> str:
    """'3-seater', '3 seats', '3seat'; not '13 seats', '3 seaters' or 'three seater'.

    Without ``n`` the pattern captures the stated count: one digit 1 to 9, or any
    count without a leading zero when ``any_count`` is set.
    """
    digit = f"({n})" if n is not None else ("([1-9][0-9]*)" if any_count else "([1-9])")
    return rf"(?i)(?<![A-Za-z0-9]){digit}\s*[- ]?\s*(?:seater|seats|seat)(?![A-Za-z0-9])"


def mentions(pattern: str, *cols: str) -> Column:
    """True when any of the (nullable) text columns matches; null texts match nothing."""
    tests = [F.coalesce(F.col(c).rlike(pattern), F.lit(False)) for c in cols]
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out


def like_escape(token: Column) -> Column:
    """A search token as a LIKE body: '%' and '_' stay wildcards, backslash is literal."""
    return F.regexp_replace(token, r"\\", r"\\\\")
