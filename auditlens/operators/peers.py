"""Accounts judged by the company they keep: comparisons within a role.

Roles come from the maintained access profiles.  An account has the role of
each of its profiles; accounts without a profile share the role ``""``, which
may hold most accounts, so medians and percentiles are exact order statistics
over counted values and never gather a role in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.functions.quantiles import order_statistics, percentiles
from auditlens.operators.alerts import alert_volume_spike
from auditlens.operators.incidents import account_name
from auditlens.operators.joins import broadcast_if_small
from auditlens.policy import DEFAULT_POLICY, Policy

MEASURES = ["Events", "Objects", "Sensitive", "AfterHours"]


def with_roles(rows: DataFrame, profiles: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """``rows`` (with ``Account``) once per role of the account, in ``Role``."""
    roles = profiles.select(account_name().alias("Account"), account_name("RoleName").alias("Role")).distinct()
    return (rows.join(broadcast_if_small(roles, policy.broadcast_max_rows), "Account", "left")
            .withColumn("Role", F.coalesce("Role", F.lit(""))))


def account_measures(flagged: DataFrame) -> DataFrame:
    """Per account: events, distinct objects, sensitive events and events after hours."""
    named = flagged.withColumn("Account", account_name()).where(F.col("Account") != "")
    # One row per account and object first: a busy account is spread over its objects.
    objects = named.groupBy("Account", "ObjectName").agg(
        F.count(F.lit(1)).alias("e"), F.count_if("IsSensitiveObject").alias("s"), F.count_if("IsAfterHours").alias("h"))
    return objects.groupBy("Account").agg(F.sum("e").alias("Events"), F.count_if(F.col("ObjectName") != "").alias("Objects"),
                                          F.sum("s").alias("Sensitive"), F.sum("h").alias("AfterHours"))


def peer_comparison(flagged: DataFrame, profiles: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Each account's measures beside the median of the other accounts of its role.

    Without an account, the values above its own move down one place.  So the
    median of the others follows from the values around the middle of the role
    and the account's own, and no account is compared with every other.
    """
    accounts = with_roles(account_measures(flagged), profiles, policy).checkpoint()
    long = accounts.select("Role", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in MEASURES])).alias("m")).select("Role", "m.*")
    low, high = lambda n: F.floor((n - 2) / 2), lambda n: F.floor((n - 1) / 2)
    middle = order_statistics(long, ["Role", "measure"], "value", {
        "low": low, "above_low": lambda n: low(n) + 1, "high": high, "above_high": lambda n: high(n) + 1})
    by_measure = middle.groupBy("Role").agg(F.max("n").alias("n"), *[
        F.max(F.when(F.col("measure") == m, F.struct("low", "above_low", "high", "above_high"))).alias(f"_{m}") for m in MEASURES])

    def median(m: str) -> Column:
        others = lambda place: F.when(F.col(m) <= F.col(f"_{m}.{place}"), F.col(f"_{m}.above_{place}")).otherwise(F.col(f"_{m}.{place}"))
        return F.when(F.col("n") > 1, (others("low") + others("high")) / F.lit(2.0)).alias(f"Peer{m}")

    return (accounts.join(broadcast_if_small(by_measure, policy.broadcast_max_rows), "Role")
            .select("Role", "Account", *MEASURES, (F.col("n") - 1).alias("Peers"), *[median(m) for m in MEASURES]))


def volume_tuning(native: DataFrame, profiles: DataFrame, n: int = 50, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per role: how many batches accounts run in 5 minutes, and how often ``n`` would fire.

    Each account and 5 minutes with batches counts once; thresholds per role
    can be read off the percentiles.
    """
    groups = with_roles(alert_volume_spike(native, threshold=1).withColumn("Account", account_name()), profiles, policy).checkpoint()
    totals = groups.groupBy("Role").agg(F.max("StatementCount").alias("MaxCount"), F.count_if(F.col("StatementCount") >= n).alias("Alerts"))
    accounts = groups.select("Role", "Account").distinct().groupBy("Role").agg(F.count(F.lit(1)).alias("Accounts"))
    shares = percentiles(groups, ["Role"], "StatementCount", {"P50": 0.5, "P95": 0.95, "P99": 0.99})
    return (shares.join(totals, "Role").join(accounts, "Role")
            .select("Role", "Accounts", F.col("n").alias("Windows"), "P50", "P95", "P99", "MaxCount", "Alerts"))
