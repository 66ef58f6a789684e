"""Statements read as T-SQL: masking and permission changes."""

import random

import pytest

from auditlens.functions.tsql import mask_statement, masked
from auditlens.operators.permissions import permission_changes


def test_masked_column_equals_masked_statements(spark):
    texts = ["SELECT a1 FROM b", "SELECT 1", "a.5 .5 [6 x]", "x\u0663 \u0663", "a--b", "a/*b*/c", "'a'", '"a', "é 1", "@p3", "a-1", "", None]
    got = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", masked("t").alias("m")).orderBy("i").collect()
    assert [r.m for r in got] == [t if t is None else mask_statement(t) for t in texts]


@pytest.mark.parametrize("statement, masked", [
    ("SELECT TOP 25 * FROM recon_03 WHERE x = 1.5e3", "SELECT TOP ? * FROM recon_03 WHERE x = ?"),
    ("a = .5 AND b.c1 = -7", "a = ? AND b.c1 = -?"),
    ("N'O''Brien' + '' + \"two\"", "N'?' + '?' + \"?\""),
    ("a/* 1 /* 'x */ */b -- 2\r\n3", "a b  \r\n?"),
    ("x /* open 'a'", "x  "), ("y 'open -- 5", "y '?'"),
    ("[Order 66] [a]]b 7] 'x'", "[Order 66] [a]]b 7] '?'"), ("[open 5", "[open ?"),
    ("straße٣ ٣x", "straße٣ ?"), ("", ""), (" \t", " \t")])
def test_masking(statement, masked):
    assert mask_statement(statement) == masked
    assert mask_statement(masked) == masked


def plain_mask(text):
    """The masking rules followed character by character."""
    out, at = "", 0
    while at < len(text):
        rest = text[at:]
        if rest.startswith("--"):
            while at < len(text) and text[at] not in "\r\n":
                at += 1
            out += " "
        elif rest.startswith("/*"):
            depth, at = 1, at + 2
            while depth and at < len(text):
                step = 2 if text[at:at + 2] in ("/*", "*/") else 1
                depth += {"/*": 1, "*/": -1}.get(text[at:at + 2], 0)
                at += step
            out += " "
        elif rest[0] in "'\"":
            at += 1
            while at < len(text) and (text[at] != rest[0] or text[at:at + 2] == rest[0] * 2):
                at += 2 if text[at] == rest[0] else 1
            at += 1
            out += f"{rest[0]}?{rest[0]}"
        elif rest[0] == "[" and "]" in rest.replace("]]", "  "):
            end = at + rest.replace("]]", "  ").index("]") + 1
            out += text[at:end]
            at = end
        elif rest[0].isalnum() or rest[0] in "_.":
            end = at
            while end < len(text) and (text[end].isalnum() or text[end] in "_."):
                end += 1
            word = text[at:end]
            out += "?" if word[0].isdigit() or word[0] == "." and word[1:2].isdigit() else word
            at = end
        else:
            out += rest[0]
            at += 1
    return out


def test_masking_equals_the_rules_on_random_statements():
    rnd = random.Random(3)
    parts = ["a", "7", ".", "_", " ", "'", "''", '"', "[", "]", "]]", "/*", "*/", "--", "\n", "/", "*", "-", "é"]
    for _ in range(30_000):
        text = "".join(rnd.choice(parts) for _ in range(rnd.randint(0, 12)))
        assert mask_statement(text) == plain_mask(text), text
        assert mask_statement(mask_statement(text)) == mask_statement(text), text


@pytest.mark.parametrize("statement, changes", [
    ("GRANT SELECT, view  definition ON OBJECT::[dbo].[Wire Log] (a, b) TO [Corp\\Bob], u2 WITH GRANT OPTION AS dbo",
     [(False, p, "dbo.wire log", g) for g in ("corp\\bob", "u2") for p in ("select", "view definition")]),
    ("revoke SELECT (Salary) on hr.Staff from bob cascade; DENY control TO eve",
     [(True, "select", "hr.staff", "bob"), (True, "control", "", "eve")]),
    ("alter   role db_owner\n add   member usr_tmp ALTER ROLE [db_owner] DROP MEMBER x",
     [(False, "member", "db_owner", "usr_tmp"), (True, "member", "db_owner", "x")]),
    ("EXEC sys.sp_addrolemember N'db_owner', 'etl';exec sp_droprolemember @membername = 'etl', @rolename='db_owner'",
     [(False, "member", "db_owner", "etl"), (True, "member", "db_owner", "etl")]),
    ("GRANT USAGE ON SYMMETRIC KEY::k TO a GRANT EXECUTE TO b",
     [(False, "usage", "k", "a"), (False, "execute", "", "b")]),
    ("REVOKE GRANT OPTION FOR SELECT ON t FROM a", []),
    ("SELECT 'GRANT SELECT ON t TO u' /* GRANT x TO y */ -- deny z to u\n, [grant] FROM GrantLog", []),
    ("GRANT", []), ("GRANT SELECT ON", []), ("REVOKE x FROM", []), ("ALTER ROLE", []), ("sp_addrolemember 'a'", []), ("", [])])
def test_permission_changes(statement, changes):
    assert permission_changes(statement) == changes
