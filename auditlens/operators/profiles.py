"""Detections driven by the maintained access profiles and sensitive catalogue.

Profiles are gathered to one row per account, so an event meets its account
once however many profiles that has.  The catalogue is joined by term: the
names that events use are cut into terms, and a catalogued name is tried only
on names that hold its first term.  A large catalogue therefore costs a join,
not a pattern test per event and entry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.functions.terms import column_has
from auditlens.functions.timecols import utc_hour
from auditlens.operators.findings import as_findings
from auditlens.operators.incidents import account_name
from auditlens.operators.joins import broadcast_if_small
from auditlens.policy import DEFAULT_POLICY, Policy

OUTSIDE_HOURS = (
    "{hour}:00 UTC is in none of the shifts kept for {UserName}: {shifts}",
    "Ask the roster owner whether {UserName} changed shifts, then correct the profile or the access")
OUT_OF_ROLE = (
    "{ObjectName} is in the catalogue of sensitive objects; the profiles of {UserName} cover: {allowed}",
    "Have the owner of the object confirm the need, then add the schema to the profile or remove the right")


def _trimmed(col: Column) -> Column:
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def _terms(col: Column | str) -> Column:
    """The distinct whole terms of a text, in lower case."""
    return F.filter(F.array_distinct(F.split(F.lower(col), "[^a-z0-9]+")), lambda t: t != "")


def account_profiles(profiles: DataFrame) -> DataFrame:
    """One row per account: its shifts and expected schemas."""
    schemas = F.filter(F.transform(F.split(F.coalesce("ExpectedSchemas", F.lit("")), ","), _trimmed), lambda s: s != "")
    return (profiles.groupBy(account_name().alias("account"))
            .agg(F.array_sort(F.collect_set(F.struct(F.col("NormalWorkingHoursStart").cast("int").alias("first"),
                                                     F.col("NormalWorkingHoursEnd").cast("int").alias("last")))).alias("shifts"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set(schemas)))).alias("schemas")))


def catalogued_names(names: DataFrame, catalog: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The rows of ``names`` (one column, ObjectName) that hold a catalogued object as a whole term.

    A catalogued name without a letter or digit can't be found by term and
    matches nothing.
    """
    entries = (catalog.select(_trimmed(F.col("ObjectName")).alias("entry")).distinct()
               .withColumn("term", F.get(_terms("entry"), 0)).where(F.col("term").isNotNull()))
    return (names.distinct().withColumn("term", F.explode(_terms("ObjectName")))
            .join(broadcast_if_small(entries, policy.broadcast_max_rows), "term")
            .where(column_has("ObjectName", "entry")).select("ObjectName").distinct())


def profile_findings(audit: DataFrame, profiles: DataFrame, catalog: DataFrame,
                     policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Work outside all shifts of the account, and catalogued objects outside its expected schemas.

    Accounts without a profile are never reported, nor are those without an
    expected schema for their objects.  An event that breaks both rules has
    two findings.
    """
    known = broadcast_if_small(account_profiles(profiles), policy.broadcast_max_rows)
    rows = audit.join(known, account_name() == F.col("account")).withColumn("_hour", utc_hour("EventTime"))
    off = rows.where(~F.exists("shifts", lambda s: (F.col("_hour") >= s["first"]) & (F.col("_hour") < s["last"])))
    shifts = F.array_join(F.transform("shifts", lambda s: F.concat(s["first"].cast("string"), F.lit("-"), s["last"].cast("string"))), ", ")
    outside = as_findings(off, "After-hours behavioural anomaly", "BehaviorAnomaly", 55, OUTSIDE_HOURS,
                          hour=F.col("_hour"), shifts=shifts)

    scoped = rows.where((F.size("schemas") > 0) & ~F.exists("schemas", lambda s: F.upper(s) == "ALL"))
    sensitive = broadcast_if_small(catalogued_names(scoped.select("ObjectName"), catalog, policy), policy.broadcast_max_rows)
    strange = (scoped.join(sensitive, "ObjectName", "left_semi")
               .where(~F.exists("schemas", lambda s: column_has("ObjectName", s) | column_has("Statement", s))))
    beyond = as_findings(strange, "Out-of-role data access", "SegregationOfDuties", 70, OUT_OF_ROLE,
                         allowed=F.array_join("schemas", ", "))
    return outside.unionByName(beyond)
