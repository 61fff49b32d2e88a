"""Text rules for account records, as native column expressions.

White space follows Python's ``str.isspace``: ASCII controls 09-0D and 1C-1F,
space, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F
and U+3000.  Spark's own ``trim`` removes only spaces, so these expressions use
an explicit character class.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cadence.functions.columns import WS, col_, strip_ws


def normalize_name(c) -> Column:
    """Trim and collapse inner white-space runs to one space; null becomes empty."""
    return F.regexp_replace(strip_ws(F.coalesce(col_(c), F.lit(""))), f"{WS}+", " ")


def normalize_email(c) -> Column:
    """Trim and lower-case; null becomes empty."""
    return F.lower(strip_ws(F.coalesce(col_(c), F.lit(""))))


def full_name(first, last) -> Column:
    """Normalised first and last name joined by one space, normalised again."""
    return normalize_name(F.concat(normalize_name(first), F.lit(" "), normalize_name(last)))


def email_is_valid(normalized) -> Column:
    """Strict syntax rule on an already normalised email."""
    e = col_(normalized)
    local = F.substring_index(e, "@", 1)
    domain = F.substring_index(e, "@", -1)
    at_count = F.length(e) - F.length(F.regexp_replace(e, "@", ""))

    def no_edge_dots(part):
        return ~part.startswith(".") & ~part.endswith(".")

    rule = (
        (F.length(e) >= 1) & (F.length(e) <= 254) & (at_count == 1)
        & (F.length(local) > 0) & (F.length(domain) > 0)
        & ~e.rlike(WS) & no_edge_dots(local) & no_edge_dots(domain)
        & ~e.contains("..") & domain.contains(".")
    )
    return F.coalesce(rule, F.lit(False))


def mask_email(normalized) -> Column:
    """Redact the local part: '' -> ***, 1 char -> *, 2 -> a*, longer -> a***z; no @ gives ''."""
    e = col_(normalized)
    at = F.instr(e, "@")
    local = F.substring_index(e, "@", 1)
    domain = F.substring(e, at + 1, F.length(e))
    n = F.length(local)
    masked_local = (
        F.when(n == 0, F.lit("***"))
        .when(n == 1, F.lit("*"))
        .when(n == 2, F.concat(F.substring(local, 1, 1), F.lit("*")))
        .otherwise(F.concat(F.substring(local, 1, 1), F.lit("***"), F.substring(local, -1, 1)))
    )
    return F.when((F.length(e) == 0) | (at == 0), F.lit("")).otherwise(
        F.concat(masked_local, F.lit("@"), domain)
    )


def words(c) -> Column:
    """Non-empty white-space separated words of a string."""
    return F.filter(F.split(strip_ws(col_(c)), f"{WS}+"), lambda w: F.length(w) > 0)


def initials(display_name) -> Column:
    """'U' without words, the first two letters of a single word, else first and last initials."""
    ws = words(F.regexp_replace(col_(display_name), "[@.]", " "))
    n = F.size(ws)
    first = F.try_element_at(ws, F.lit(1))
    last = F.try_element_at(ws, F.lit(-1))
    return (
        F.when(n == 0, F.lit("U"))
        .when(n == 1, F.upper(F.substring(first, 1, 2)))
        .otherwise(F.upper(F.concat(F.substring(first, 1, 1), F.substring(last, 1, 1))))
    )
