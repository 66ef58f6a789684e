"""Reading T-SQL text: comments, quoted text, names and words.

Comments may nest, which no JVM regular expression can follow, so texts are
read in Arrow batches with one pattern per use.  An unclosed comment or quoted
text runs to the end.  ``]]`` stands for a bracket inside a bracketed name; an
unclosed ``[`` is ordinary text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# ``&comment`` calls itself for each comment within a comment.
_COMMENT = r"(?P<comment>--[^\r\n]*|(?P<nested>/\*(?:[^*/]++|\*(?!/)|/(?!\*)|(?&nested))*+(?:\*/|\Z)))"
_QUOTED = r"""(?P<quoted>'(?:[^']++|'')*+(?:'|\Z)|"(?:[^"]++|"")*+(?:"|\Z))"""
_BRACKETED = r"(?P<name>\[(?:[^\]]++|\]\])*+\])"
_WORD = r"(?P<word>[\p{L}\p{Nd}_.]++)"
_NATIONAL = r"(?P<national>[nN]'(?:[^']++|'')*+(?:'|\Z))"


@lru_cache(maxsize=4)
def _pattern(*parts: str):
    import regex
    return regex.compile("|".join(parts))


def mask_statement(text: str) -> str:
    """The statement without data values.

    Comments become a space, quoted text becomes ``?`` between its quotes, and
    so do words that begin with a digit.  Names, key words, white space and
    operators stay.  Masking a masked statement changes nothing.
    """
    def masked(m) -> str:
        kind, found = m.lastgroup, m[0]
        if kind == "word":
            digit = found[1:2] if found[0] == "." else found[0]
            return "?" if digit.isdecimal() else found
        if kind == "quoted":
            return f"{found[0]}?{found[0]}"
        return found if kind == "name" else " "

    return _pattern(_COMMENT, _QUOTED, _BRACKETED, _WORD).sub(masked, text)


def tokens(text: str) -> list[tuple[str, str]]:
    """(kind, text) of the statement's parts: ``word``, ``quoted`` or ``sign``.

    Names lose their brackets and quoted text its quotes; comments and white
    space are left out.  A dot is a sign, so ``a.[b c]`` has three parts.
    """
    out = []
    for m in _pattern(_COMMENT, _NATIONAL, _QUOTED, _BRACKETED, r"(?P<plain>[\p{L}\p{N}_@#$]++)", r"(?P<sign>\S)").finditer(text):
        kind, found = m.lastgroup, m[0]
        if kind in ("plain", "sign"):
            out.append(("word" if kind == "plain" else "sign", found))
        elif kind == "name":
            out.append(("name", found[1:-1].replace("]]", "]")))
        elif kind in ("national", "quoted"):
            found = found.removeprefix("N").removeprefix("n")
            quote = found[0]
            closed = len(found) > 1 and found.endswith(quote)
            out.append(("name" if quote == '"' else "quoted", found[1:-1 if closed else None].replace(quote * 2, quote)))
    return out


def executed_text(statement: str) -> str:
    """The statement that a call of sp_executesql passes as text, else the statement itself."""
    if "sp_executesql" in statement.lower():
        parts = iter(tokens(statement))
        for kind, part in parts:
            if kind in ("word", "name") and part.lower() == "sp_executesql":
                kind, part = next(parts, ("", ""))
                if kind == "word" and part.lower() in ("@stmt", "@statement"):
                    next(parts, None)  # the equals sign
                    kind, part = next(parts, ("", ""))
                if kind == "quoted":
                    return part
    return statement


_VALUE = r"""(?:n?'\?'|"\?"|\?)"""
_VALUES = re.compile(rf"({_VALUE})(?: ?, ?{_VALUE})+")


def statement_shape(text: str) -> str:
    """What statements that differ only in their values have in common.

    The executed text without data values, in lower case and with single
    spaces; a list of values counts as its first one, however long it is.
    """
    return _VALUES.sub(r"\1", " ".join(mask_statement(executed_text(text)).lower().split()))


@F.pandas_udf(StringType())
def _shape(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for part in texts:
        yield part.map(statement_shape, na_action="ignore")


def shaped(col: Column | str) -> Column:
    """``statement_shape`` over a column; null stays null."""
    return _shape(col)


@F.pandas_udf(StringType())
def _mask(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for part in texts:
        yield part.map(mask_statement, na_action="ignore")


# Masking changes no text without quotes, comments and digits that begin a word.
# Which other characters are letters or digits is left to the masking itself.
_MAY_CHANGE = r"""['"]|--|/\*|(?<![A-Za-z0-9_])[0-9]|[^\x00-\x7F]"""


def masked(col: Column | str) -> Column:
    """``mask_statement`` over a column; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(_mask(F.when(c.rlike(_MAY_CHANGE), c)), c)
