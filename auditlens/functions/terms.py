"""Whole-term and keyword matching as JVM regular expressions.

``has``: the text contains a member as a whole term, ignoring case.  A term is
a maximal run of ASCII letters and digits, so ``_`` and ``.`` separate terms:
``payments.WireTransfers`` and ``WireTransfers_old`` have the term
``WireTransfers`` while ``WireTransfersArchive`` does not.  A member made of
several words (``PERMISSION CHANGE``) matches those terms in order, separated
by any non-term characters.  Where a member starts or ends with punctuation
(``hr.``) no boundary is required on that side.

``kw``: the text contains a keyword between boundaries outside
``[A-Za-z0-9_]``, ignoring case, with any white space between the words of a
multi-word keyword.  Keywords inside comments and literals match too.

Each list becomes one alternation pattern, built once on the driver and
compiled once per task, so matching stays inside whole-stage code generation.
Most texts lack the members' words altogether.  A plain search for these is
much cheaper than a pattern, so it comes first.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_TERM_CHARS = "A-Za-z0-9"
_WORD_CHARS = "A-Za-z0-9_"


def _escape(text: str) -> str:
    return re.sub(r"([\\^$.|?*+()\[\]{}\-])", r"\\\1", text)


def _term_body(member: str) -> str:
    lead = re.match(r"[^A-Za-z0-9]*", member).group(0)
    trail = re.search(r"[^A-Za-z0-9]*$", member).group(0) if member.strip(lead) else ""
    words = [w for w in re.split(r"[^A-Za-z0-9]+", member) if w]
    body = f"[^{_TERM_CHARS}]+".join(_escape(w) for w in words)
    return _escape(lead) + body + _escape(trail)


def _starting(members: Iterable[str]) -> str:
    """Look-ahead for the first characters of the members, which rules out most places of a text at once."""
    return "(?=[" + "".join(sorted({_escape(m[0]) for m in members})) + "])"


def term_pattern(members: Iterable[str]) -> str:
    """Regex for ``has any of members`` (whole terms, any case)."""
    members, by_edge = list(members), {}
    for m in members:
        left = f"(?<![{_TERM_CHARS}])" if m[0].isalnum() else ""
        right = f"(?![{_TERM_CHARS}])" if m[-1].isalnum() else ""
        by_edge.setdefault(left, []).append(_term_body(m) + right)
    return f"(?i){_starting(members)}(?:" + "|".join(f"{left}(?:{'|'.join(alts)})" for left, alts in by_edge.items()) + ")"


def keyword_pattern(keywords: Iterable[str]) -> str:
    """Regex for ``kw(keywords)``: whole keywords, any case, any white space."""
    words = [k.split() for k in keywords]
    alts = [r"\s+".join(map(_escape, w)) for w in words]
    return (f"(?i){_starting(w[0] for w in words)}(?<![{_WORD_CHARS}])(?:" + "|".join(alts) + f")(?![{_WORD_CHARS}])")


def _found(text: Column, members: Iterable[str], words: str, pattern: str) -> Column:
    """Whether ``pattern`` occurs, looked for only in texts that hold the longest word of a member."""
    longest = {max(re.findall(words, m), key=len, default="").lower() for m in members}
    match = text.rlike(pattern)
    if all(w and w.isascii() for w in longest):
        needed = sorted(w for w in longest if not any(other in w for other in longest - {w}))
        match = reduce(Column.__or__, (F.lower(text).contains(w) for w in needed)) & match
    return F.coalesce(match, F.lit(False))


def has_any(col: Column | str, members: Iterable[str] | str) -> Column:
    """True when ``col`` has any member as a whole term (null text is false)."""
    members = [members] if isinstance(members, str) else list(members)
    c = F.col(col) if isinstance(col, str) else col
    return _found(c, members, f"[{_TERM_CHARS}]+", term_pattern(members))


def names(col: Column | str, name: str) -> Column:
    """True when ``col`` contains ``name`` letter by letter, any case, between term boundaries."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.rlike(f"(?i)(?<![{_TERM_CHARS}]){_escape(name)}(?![{_TERM_CHARS}])"), F.lit(False))


def either_has(obj: Column | str, stmt: Column | str, members: Iterable[str] | str) -> Column:
    """``ObjectName has S or Statement has S``."""
    members = [members] if isinstance(members, str) else list(members)
    return has_any(obj, members) | has_any(stmt, members)


def column_has(col: Column | str, member: Column | str) -> Column:
    """``has`` for a member that comes from a column, by the same rules as ``has_any``."""
    text, m = (F.col(c) if isinstance(c, str) else c for c in (col, member))
    edge = f"[^{_TERM_CHARS}]"
    lead = F.regexp_extract(m, f"^{edge}*", 0)
    inner = F.regexp_replace(m, f"^{edge}+|{edge}+$", "")
    trail = F.when(inner == "", "").otherwise(F.regexp_extract(m, f"{edge}*$", 0))
    literal = lambda c: F.concat(F.lit(r"\Q"), c, F.lit(r"\E"))
    pattern = F.concat(F.lit("(?i)"), F.when(lead == "", f"(?<![{_TERM_CHARS}])").otherwise(literal(lead)),
                       F.regexp_replace(inner, f"{edge}+", f"{edge}+"),
                       F.when((trail == "") & (inner != ""), f"(?![{_TERM_CHARS}])").otherwise(literal(trail)))
    return F.coalesce(F.regexp_like(text, pattern), F.lit(False))


def kw(col: Column | str, keywords: Iterable[str]) -> Column:
    """True when ``col`` contains any keyword between word boundaries."""
    c = F.col(col) if isinstance(col, str) else col
    keywords = list(keywords)
    return _found(c, keywords, r"\S+", keyword_pattern(keywords))


def contains_ci(col: Column | str, members: Iterable[str]) -> Column:
    """Case-insensitive substring test for any member."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.rlike("(?i)(?:" + "|".join(_escape(m) for m in members) + ")"),
                      F.lit(False))
