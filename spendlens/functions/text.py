"""Text expressions: Unicode-aware trimming and concept normalization."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab to carriage return, space, next line,
# no-break space, Ogham space mark, en quad to hair space, line and paragraph
# separators, narrow no-break, medium mathematical and ideographic spaces.
# `trim` alone removes only the ASCII space.
WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680"
               "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")

# Concept rules for expense descriptions, checked in this order; the first key
# found anywhere in the lower-cased, trimmed text replaces the whole text.
DEFAULT_CONCEPT_RULES: tuple[tuple[str, str], ...] = (
    ("lunch", "meal"), ("dinner", "meal"), ("breakfast", "meal"), ("snack", "meal"),
    ("milk", "dairy"), ("curd", "dairy"), ("yogurt", "dairy"),
    ("fastag", "toll"),
    ("bike service", "vehicle_service"), ("car service", "vehicle_service"),
    ("laptop", "electronics"),
    ("gift", "gift"), ("gift wrap", "gift"),
)


def unicode_trim(col: Column) -> Column:
    """Removes Unicode white space at both ends (no regular expression)."""
    return F.btrim(col, F.lit(WHITE_SPACE))


def concept_of(col: Column, rules: Sequence[tuple[str, str]] = DEFAULT_CONCEPT_RULES,
               fallback: Column | None = None) -> Column:
    """Lower-case and trim `col`, then apply the first matching substring rule.

    Without a match the result is the cleaned text itself, or `fallback` when
    one is given. Word boundaries are ignored on purpose.
    """
    def first_rule(clean: Column) -> Column:
        out = clean if fallback is None else fallback
        for key, concept in reversed(list(rules)):
            out = F.when(clean.contains(key), F.lit(concept)).otherwise(out)
        return out

    # Binding the cleaned text once (as the element of a one-item array) keeps
    # the rule chain from recomputing it in every branch.
    return F.transform(F.array(unicode_trim(F.lower(col))), first_rule)[0]


def matched_concept(col: Column, rules: Sequence[tuple[str, str]] = DEFAULT_CONCEPT_RULES,
                    unmatched: str = "unmatched") -> Column:
    """The concept a rule gives `col`, or `unmatched` when no rule applies."""
    return concept_of(col, rules, fallback=F.lit(unmatched))
