"""Keyword search and report formatting.

Keyword conditions are case-insensitive substring searches that fold ASCII
letters only. A rule's whole keyword list becomes one Java regular
expression, ``(?i)`` plus the quoted keywords as alternatives: Java's
``(?i)`` folds only ASCII letters, the pattern is a literal compiled once
per task, and one ``rlike`` keeps the generated code of a 15-rule plan
small. Reports that need to know *which* keywords hit upper-case ``a``-``z``
with ``translate`` once per row and test each keyword with ``contains``,
which gives the same answer.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_upper(col: Column | str) -> Column:
    """Upper-case ASCII letters only; every other character is kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(c, string.ascii_lowercase, string.ascii_uppercase)


def _folded(keyword: str) -> str:
    return keyword.translate(str.maketrans(string.ascii_lowercase, string.ascii_uppercase))


def _escape(ch: str) -> str:
    return ch if ch.isalnum() and ch.isascii() else "\\" + ch


def _trie_regex(words: list[str]) -> str:
    """Alternation of literal words factored by common prefix.

    ``find`` then tries one branch per distinct next character instead of
    one per keyword, which matters for lists of dozens of keywords.
    """
    if "" in words and len(words) == 1:
        return ""
    ends_here = "" in words
    groups: dict[str, list[str]] = {}
    for w in words:
        if w:
            groups.setdefault(w[0], []).append(w[1:])
    branches = [_escape(ch) + _trie_regex(sorted(set(rest))) for ch, rest in sorted(groups.items())]
    body = branches[0] if len(branches) == 1 else "(?:" + "|".join(branches) + ")"
    # A word that ends here makes the longer continuations optional: any match of the
    # shorter word already proves the text holds a keyword.
    return "" if ends_here else body


def keyword_pattern(keywords: Sequence[str]) -> str:
    """A Java regex matching any keyword as a literal, ASCII letters case-insensitive.

    Keywords are folded to upper case and factored into a prefix trie; with
    ``(?i)`` Java folds only ASCII letters, as the rules require.
    """
    folded = sorted({_folded(k) for k in keywords})
    return "(?i)" + _trie_regex(folded)


def contains_any(col: Column | str, keywords: Sequence[str]) -> Column:
    """True when the text holds any keyword (ASCII case folded); false for null text.

    An empty keyword list matches nothing.
    """
    if not keywords:
        return F.lit(False)
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.rlike(keyword_pattern(keywords)), F.lit(False))


def keyword_hits(col: Column | str, keywords: Sequence[str]) -> Column:
    """Array of the distinct keywords the text holds, in list order; empty for null text.

    The folded text is bound once per row by an outer lambda, so the keyword
    list is scanned against it without re-folding and without one generated
    expression per keyword.
    """
    unique = [_folded(k) for k in dict.fromkeys(keywords)]
    originals = list(dict.fromkeys(keywords))
    empty = F.array().cast("array<string>")
    if not unique:
        return empty
    pairs = F.array(*[F.struct(F.lit(u).alias("f"), F.lit(o).alias("k")) for u, o in zip(unique, originals)])

    def hits_in(text):
        return F.transform(F.filter(pairs, lambda p: text.contains(p["f"])), lambda p: p["k"])

    bound = F.transform(F.array(ascii_upper(col)), hits_in)[0]
    return F.coalesce(bound, empty)


def currency(amount: Column | str) -> Column:
    """US-style currency text: ``$1,234.50`` or ``-$1,234.50``; null stays null.

    ``format_number`` rounds half-even on the exact binary value, so 0.125
    gives ``0.12`` and 2.675 (stored just below) gives ``2.67``.
    """
    a = F.col(amount) if isinstance(amount, str) else amount
    sign = F.when(a < 0, F.lit("-$")).otherwise(F.lit("$"))
    return F.when(a.isNotNull(), F.concat(sign, F.format_number(F.abs(a), 2)))
