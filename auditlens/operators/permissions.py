"""The permission ledger: who granted what to whom, and when it was taken back.

Statements that change permissions are read as T-SQL, since one statement may
hold several changes, and comments or quoted text that name them hold none.
Few statements get that far: a keyword test inside the JVM goes first.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

from auditlens.functions.terms import kw
from auditlens.functions.timecols import utc_date
from auditlens.functions.tsql import tokens

CHANGE_KEYWORDS = ("GRANT", "REVOKE", "DENY", "MEMBER", "sp_addrolemember", "sp_droprolemember")
MEMBER = "member"
_SUBJECT = ["ServerName", "DatabaseName", "Permission", "Securable", "Grantee"]
_CHANGES = ArrayType(StructType([StructField("ends", BooleanType()), StructField("permission", StringType()),
                                 StructField("securable", StringType()), StructField("grantee", StringType())]))


class _Reader:
    """Walks over a statement's tokens."""

    def __init__(self, statement: str):
        self._tokens, self._at = tokens(statement), 0

    def __bool__(self) -> bool:
        return self._at < len(self._tokens)

    def next(self) -> tuple[str, str]:
        self._at += 1
        return self._tokens[self._at - 1]

    def at(self, *words: str) -> bool:
        """Steps over the given words or signs if they come next."""
        ahead = self._tokens[self._at:self._at + len(words)]
        if [t.lower() for kind, t in ahead if kind in ("word", "sign")] != list(words):
            return False
        self._at += len(words)
        return True

    def before(self, *words: str) -> bool:
        """Whether one of the words or signs comes next, or nothing does."""
        return not self or (self._tokens[self._at][0] in ("word", "sign") and self._tokens[self._at][1].lower() in words)

    def skip_columns(self) -> None:
        """Steps over a column list in parentheses."""
        if self.at("("):
            while self and not self.at(")"):
                self.next()

    def name(self) -> str:
        """One name, its parts joined by dots; a domain account keeps its backslash."""
        parts = [self.next()[1]] if self else []
        while self.before(".", "\\") and self:
            parts.append(self.next()[1])
            if self and not self.before(".", ";", ","):
                parts.append(self.next()[1])
        return "".join(parts)


def _clean(text: str) -> str:
    return text.replace("[", "").replace("]", "").strip().lower()


def _permissions(r: _Reader) -> list[str]:
    out, words = [], []
    while not r.before("on", "to", "from", ";"):
        if r.at(","):
            out, words = [*out, " ".join(words)], []
        elif r.before("("):
            r.skip_columns()
        else:
            words.append(r.next()[1])
    return [_clean(p) for p in [*out, " ".join(words)] if p.strip()]


def _securable(r: _Reader) -> str:
    name = r.name()
    while not r.before("to", "from", ";", "("):
        # What stands before a double colon is the class of the securable.
        name = r.name() if r.at(":", ":") else name + " " + r.name()
    r.skip_columns()
    return _clean(name)


def _rights(r: _Reader, ends: bool) -> Iterator[tuple[bool, str, str, str]]:
    """The rest of GRANT, REVOKE or DENY: permissions [ON securable] TO or FROM grantees."""
    option_only = r.at("grant", "option", "for")
    permissions = _permissions(r)
    securable = _securable(r) if r.at("on") else ""
    if not (r.at("to") or r.at("from")):
        return
    while r:
        grantee = _clean(r.name())
        # Without the right to pass it on, a permission still holds.
        if grantee and not option_only:
            yield from ((ends, p, securable, grantee) for p in permissions)
        if not r.at(","):
            return


def _procedure(r: _Reader, ends: bool) -> Iterator[tuple[bool, str, str, str]]:
    """The arguments of sp_addrolemember and sp_droprolemember: role, then member, unless named."""
    given = {}
    for place in ("@rolename", "@membername"):
        if r.before("@rolename", "@membername") and r:
            place = r.next()[1].lower()
            r.at("=")
        given[place] = _clean(r.name())
        if not r.at(","):
            break
    if len(given) == 2 and all(given.values()):
        yield ends, MEMBER, given["@rolename"], given["@membername"]


def permission_changes(statement: str) -> list[tuple[bool, str, str, str]]:
    """(ends, permission, securable, grantee) of every change in a statement, in lower case.

    Role membership counts as the permission ``member`` on the role.  ``ends``
    is true for REVOKE, DENY and removed members.
    """
    r, out = _Reader(statement), []
    while r:
        if r.at("with", "grant", "option"):
            continue
        if r.at("grant"):
            out += _rights(r, False)
        elif r.at("revoke") or r.at("deny"):
            out += _rights(r, True)
        elif r.at("alter", "role") or r.at("alter", "server", "role"):
            role = _clean(r.name())
            added = r.at("add", "member")
            if added or r.at("drop", "member"):
                out.append((not added, MEMBER, role, _clean(r.name())))
        elif r.at("sp_addrolemember"):
            out += _procedure(r, False)
        elif r.at("sp_droprolemember"):
            out += _procedure(r, True)
        else:
            r.next()
    return out


@F.pandas_udf(_CHANGES)
def _changes(statements: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for part in statements:
        yield part.map(lambda s: [dict(zip(_CHANGES.elementType.names, c)) for c in permission_changes(s)])


def plain_name(name: str) -> Column:
    """Lower-cased text without brackets and surrounding white space."""
    return F.lower(F.regexp_replace(F.regexp_replace(name, r"[\[\]]", ""), r"^\s+|\s+$", "")).alias(name)


def changes(audit: DataFrame) -> DataFrame:
    """One row per permission change that did not fail: subject columns, ends, At, By."""
    read = (audit.where(kw("Statement", CHANGE_KEYWORDS) & F.coalesce("Succeeded", F.lit(True)) & F.col("EventTime").isNotNull())
            .select(plain_name("ServerName"), plain_name("DatabaseName"), "EventTime", plain_name("UserName"),
                    F.explode(_changes("Statement")).alias("c")))
    return read.select("ServerName", "DatabaseName", F.col("c.permission").alias("Permission"),
                       F.col("c.securable").alias("Securable"), F.col("c.grantee").alias("Grantee"),
                       F.col("c.ends").alias("ends"), F.col("EventTime").alias("At"), F.col("UserName").alias("By"))


def permission_ledger(audit: DataFrame) -> DataFrame:
    """One row per distinct grant with its first later end; EndedAt and EndedBy are null while it is open.

    The next end is looked up within a day first.  Each day also carries the
    first end of the days after it, so that one subject with a great many
    changes is spread over as many tasks as it has days.
    """
    found = changes(audit)
    grants = found.where(~F.col("ends")).drop("ends").distinct().withColumn("end", F.lit(None).cast("struct<At:timestamp,By:string>"))
    ends = (found.where("ends").groupBy(*_SUBJECT, "At").agg(F.min("By").alias("By"))
            .withColumn("end", F.struct("At", "By")))
    events = grants.unionByName(ends).withColumn("day", utc_date("At"))
    later_days = Window.partitionBy(*_SUBJECT).orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    carried = (events.groupBy(*_SUBJECT, "day").agg(F.min("end").alias("first"))
               .withColumn("end", F.last("first", ignorenulls=True).over(later_days)).where(F.col("end").isNotNull())
               .select(*_SUBJECT, "end.At", "end.By", "end", "day"))
    # Latest first, so the last end seen is the next one; an end at the time of
    # a grant comes after it and doesn't count.
    later = (Window.partitionBy(*_SUBJECT, "day").orderBy(F.desc("At"), F.col("end").isNotNull())
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (events.unionByName(carried).withColumn("next", F.last("end", ignorenulls=True).over(later))
            .where(F.col("end").isNull())
            .select(*_SUBJECT, F.col("At").alias("GrantedAt"), F.col("By").alias("GrantedBy"),
                    F.col("next.At").alias("EndedAt"), F.col("next.By").alias("EndedBy")))
