"""Targeted detections: evidence rows and bucketed counts for specific scenarios."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.functions.lists import distinct_values
from auditlens.functions.terms import either_has, has_any, kw
from auditlens.functions.timecols import bucket_start, night, ts_lit
from auditlens.operators.joins import broadcast_if_small
from auditlens.policy import DEFAULT_AS_OF, DEFAULT_POLICY, Policy


def _u():
    return F.lower(F.col("UserName"))


def dba_night_vip(audit: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Privileged DBA activity at night on the sensitive customer table or its fields."""
    cond = (_u().isin(list(policy.priv2)) & night("EventTime", policy.night_end, policy.night_start)
            & (has_any("ObjectName", policy.scd) | has_any("Statement", policy.fields)))
    return audit.where(cond).select("EventTime", "UserName", "DatabaseName", "ObjectName",
                                    "Statement")


def normal_user_sensitive(audit: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The customer-service account touching the core sensitive tables, denied tries too."""
    cond = (_u() == policy.normal_user) & either_has("ObjectName", "Statement", policy.sens4n)
    return audit.where(cond).select("EventTime", "UserName", "ObjectName", "Succeeded",
                                    "Statement")


def financial_delete(audit: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Deletes touching money-movement tables."""
    cond = kw("Statement", ["DELETE"]) & either_has("ObjectName", "Statement", policy.money)
    return audit.where(cond).select("EventTime", "UserName", "DatabaseName", "ObjectName",
                                    "Statement")


def fraud_analyst_hr(audit: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The fraud analyst reading HR profiles, the sensitive customer table or salary data."""
    cond = (_u() == policy.fraud_analyst) & (
        has_any("ObjectName", ["EmployeeAccessProfiles", policy.scd])
        | has_any("Statement", ["hr.", "SalaryBand", "EmployeeAccessProfiles"]))
    return audit.where(cond).select("EventTime", "UserName", "ObjectName", "Statement")


def payments_analyst_risk(audit: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The payments analyst touching sanctions screening or fraud signals."""
    cond = ((_u() == policy.payments_analyst)
            & either_has("ObjectName", "Statement", ["SanctionsScreening", "FraudSignals"]))
    return audit.where(cond).select("EventTime", "UserName", "ObjectName", "Statement")


def first_sensitive_access(audit: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                           lookback: timedelta = timedelta(days=7),
                           recent: timedelta = timedelta(days=1),
                           policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Recent reads of the sensitive customer table by pairs unseen in the lookback."""
    lo, hi = ts_lit(as_of - lookback), ts_lit(as_of - recent)
    obj_has = has_any("ObjectName", policy.scd)
    rows = audit.where((F.col("EventTime") > hi) & obj_has)
    base = (audit.where(F.col("EventTime").between(lo, hi) & obj_has)
            .select("UserName", "ObjectName").distinct())
    base = broadcast_if_small(base, policy.broadcast_max_rows)
    return (rows.join(base, ["UserName", "ObjectName"], "left_anti")
            .select("EventTime", "UserName", "ObjectName", "Statement"))


def bulk_read_burst(audit: DataFrame, n: int = 50) -> DataFrame:
    """Users issuing at least ``n`` batches in a 5-minute bucket, with rows affected."""
    rows = audit.where(F.col("Action") == "BATCH COMPLETED")
    affected = (F.coalesce(F.col("AffectedRows"), F.lit(0)) if "AffectedRows" in audit.columns
                else F.lit(0))
    return (rows.groupBy("UserName", bucket_start("EventTime", 300).alias("EventTime"))
            .agg(F.count(F.lit(1)).alias("QueryCount"),
                 F.sum(affected).cast("long").alias("AffectedRows"))
            .where(F.col("QueryCount") >= n)
            .select("UserName", "EventTime", "QueryCount", "AffectedRows")
            .orderBy(F.col("QueryCount").desc(), "UserName", "EventTime"))


def multi_client_session(audit: DataFrame, n: int = 2) -> DataFrame:
    """Users acting from at least ``n`` distinct (address, application) pairs in 5 minutes."""
    rows = (audit.where((F.col("ClientIp") != "") | (F.col("ApplicationName") != ""))
            .select("UserName", bucket_start("EventTime", 300).alias("EventTime"),
                    F.concat(F.col("ClientIp"), F.lit("|"), F.col("ApplicationName")).alias("_client")))
    return (distinct_values(rows, ["UserName", "EventTime"], "_client", 10, "DistinctClients",
                            "Clients", at_least=n)
            .select("UserName", "EventTime", "DistinctClients", "Clients"))


def vip_flag_lookups(audit: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Lookups of the VIP flag in the sensitive customer table per user and 10 minutes."""
    rows = audit.where(has_any("ObjectName", policy.scd) & has_any("Statement", policy.vip_flag))
    return (rows.groupBy("UserName", bucket_start("EventTime", 600).alias("EventTime"))
            .agg(F.count(F.lit(1)).alias("VIPAccesses"))
            .where(F.col("VIPAccesses") >= 1)
            .orderBy(F.col("VIPAccesses").desc(), "UserName", "EventTime"))
