"""Successful logins that end a series of failed ones: a password was probably guessed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlens.functions.timecols import bucket_start
from auditlens.operators.findings import FAILED_LOGIN_ACTIONS
from auditlens.operators.incidents import account_name

# Words of the cloud log and codes of the host log.
FAILED = (*FAILED_LOGIN_ACTIONS, "LGIF")
SUCCEEDED = ("LOGIN SUCCEEDED", "LGIS")
_SLICE_SECONDS = 3600


def breached_logins(audit: DataFrame, n: int = 5) -> DataFrame:
    """Account, LoginTime, ClientIp, Failures, FirstFailure, LastFailure.

    One row per account and time of success that ends at least ``n`` failed
    attempts since the success before, on any server and from any address.
    Attempts at the very time of a success belong to it.  Redelivered rows
    count once; rows without an account or a time are left out.

    Each hour also carries the first success of the hours after it, so that an
    account under constant attack is spread over as many tasks as it has hours.
    """
    failed = F.col("Action").isin(*FAILED)
    attempts = (audit.where(failed | F.col("Action").isin(*SUCCEEDED)).distinct()
                .select(account_name().alias("Account"), "EventTime", failed.alias("failed"),
                        F.coalesce("ClientIp", F.lit("")).alias("ClientIp"))
                .where((F.col("Account") != "") & F.col("EventTime").isNotNull()))
    times = (attempts.groupBy("Account", "EventTime")
             .agg(F.count_if("failed").alias("failures"),
                  F.min(F.when(~F.col("failed"), F.struct(F.col("EventTime").alias("at"), "ClientIp"))).alias("login"))
             .withColumn("slice", bucket_start("EventTime", _SLICE_SECONDS)))
    later = Window.partitionBy("Account").orderBy(F.desc("slice")).rowsBetween(Window.unboundedPreceding, -1)
    carried = (times.groupBy("Account", "slice").agg(F.min("login").alias("first"))
               .select("Account", "slice", F.last("first", ignorenulls=True).over(later).alias("carried")))
    # Latest first, so the last success seen is the next one.
    onwards = Window.partitionBy("Account", "slice").orderBy(F.desc("EventTime")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ended = times.join(carried, ["Account", "slice"]).withColumn(
        "login", F.coalesce(F.last("login", ignorenulls=True).over(onwards), "carried"))
    return (ended.where((F.col("failures") > 0) & F.col("login").isNotNull()).groupBy("Account", "login")
            .agg(F.sum("failures").alias("Failures"), F.min("EventTime").alias("FirstFailure"), F.max("EventTime").alias("LastFailure"))
            .where(F.col("Failures") >= n)
            .select("Account", F.col("login.at").alias("LoginTime"), F.col("login.ClientIp").alias("ClientIp"),
                    "Failures", "FirstFailure", "LastFailure"))
