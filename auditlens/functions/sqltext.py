"""SQL text fragments (DuckDB dialect) used by the reference queries in the library.

They restate the matching rules of ``auditlens.functions.terms`` with the
boundaries spelled out, so the reference SQL needs no look-around.
"""

from __future__ import annotations

import re
from collections.abc import Iterable


def _esc(text: str) -> str:
    return re.sub(r"([\\^$.|?*+()\[\]{}\-])", r"\\\1", text)


def quote(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("'", "''") + "'"


def has_sql(col: str, members: Iterable[str] | str) -> str:
    """``col has any member`` as a DuckDB predicate."""
    members = [members] if isinstance(members, str) else list(members)
    alts = []
    for m in members:
        words = [w for w in re.split(r"[^A-Za-z0-9]+", m) if w]
        body = "[^A-Za-z0-9]+".join(_esc(w) for w in words)
        left = "(^|[^A-Za-z0-9])" if m[0].isalnum() else ""
        right = "($|[^A-Za-z0-9])" if m[-1].isalnum() else _esc(m[len(m.rstrip('.')):])
        alts.append(left + body + right)
    pattern = "(?i)(" + "|".join(f"(?:{a})" for a in alts) + ")"
    return f"coalesce(regexp_matches({col}, {quote(pattern)}), false)"


def names_sql(col: str, name: str) -> str:
    """``names(col, name)`` as a DuckDB predicate."""
    pattern = f"(?i)(^|[^A-Za-z0-9]){_esc(name)}($|[^A-Za-z0-9])"
    return f"coalesce(regexp_matches({col}, {quote(pattern)}), false)"


def kw_sql(col: str, keywords: Iterable[str]) -> str:
    """``kw(keywords)`` as a DuckDB predicate."""
    alts = [r"\s+".join(_esc(w) for w in k.split()) for k in keywords]
    pattern = "(?i)(^|[^A-Za-z0-9_])(" + "|".join(alts) + ")($|[^A-Za-z0-9_])"
    return f"coalesce(regexp_matches({col}, {quote(pattern)}), false)"


def in_list(values: Iterable[str]) -> str:
    """A SQL list of string literals for IN."""
    return "(" + ", ".join(quote(v) for v in values) + ")"


def bucket_sql(col: str, seconds: int) -> str:
    """Start of the epoch-aligned bucket of ``seconds`` (a time-zone-aware instant)."""
    step = seconds * 1_000_000
    return f"to_timestamp((epoch_us({col}) // {step}) * {seconds})"


def first_distinct_sql(col: str, n: int) -> str:
    """Compact JSON array of the first ``n`` distinct non-null values, ascending."""
    return f"to_json(list_slice(list_sort(list_distinct(list({col}))), 1, {n}))"
