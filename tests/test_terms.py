"""Whole-term and keyword matching at their boundaries."""

import pytest
from pyspark.sql import functions as F

from auditlens.functions.terms import contains_ci, has_any, kw


def _eval(spark, text, expr_fn):
    return spark.createDataFrame([(text,)], "t string").select(expr_fn(F.col("t")).alias("v")).first().v


@pytest.mark.parametrize("text,expected", [
    ("SELECT * FROM payments.WireTransfers", True),
    ("SELECT * FROM WireTransfers_old", True),
    ("SELECT * FROM payments.WireTransfersArchive", False),
    ("select * from [payments].[wiretransfers]", True),
    ("", False),
    (None, False),
])
def test_has_term(spark, text, expected):
    assert _eval(spark, text, lambda c: has_any(c, ["WireTransfers"])) is expected


def test_credit_score_is_not_core(spark):
    text = "SELECT CreditScore FROM auditdemo.SensitiveCustomerData"
    assert _eval(spark, text, lambda c: has_any(c, ["core"])) is False
    assert _eval(spark, "SELECT * FROM core.Customers", lambda c: has_any(c, ["core"])) is True


def test_phrase_terms_in_order(spark):
    assert _eval(spark, "DATABASE ROLE MEMBER CHANGE", lambda c: has_any(c, ["ROLE MEMBER CHANGE"]))
    assert not _eval(spark, "MEMBER ROLE CHANGE", lambda c: has_any(c, ["ROLE MEMBER CHANGE"]))


def test_trailing_punctuation_term(spark):
    assert _eval(spark, "select * from hr.Employees", lambda c: has_any(c, ["hr."]))
    assert _eval(spark, "select * from HR.Employees", lambda c: has_any(c, ["hr."]))
    assert not _eval(spark, "select * from chr.Employees", lambda c: has_any(c, ["hr."]))


@pytest.mark.parametrize("text,expected", [
    ("deny  select ON x TO y", True),
    ("ALTER\r\n  ROLE db_owner ADD MEMBER x", True),
    ("SELECT * FROM GrantLog", False),
    ("UPDATE t SET DeleteFlag = 1", False),
    ("-- do not DROP this\nSELECT 1", True),
    ("SELECT 'grant' AS word", True),
    ("x_DROP_y", False),
])
def test_keywords(spark, text, expected):
    assert _eval(spark, text, lambda c: kw(c, ["DROP", "DENY", "ALTER ROLE", "GRANT"])) is expected


def test_substring_match_counts_lookalikes(spark):
    text = "DELETE FROM payments.WireTransfersArchive"
    assert _eval(spark, text, lambda c: contains_ci(c, ["WireTransfers"])) is True


@pytest.mark.parametrize("text", ["aLTer\t ROLE x", "é ALTER  role", "sp_AddRoleMember 'a'"])
def test_keywords_of_several_words_in_any_case(spark, text):
    assert _eval(spark, text, lambda c: kw(c, (k for k in ["DROP USER", "ALTER ROLE", "sp_addrolemember"])))
