"""What each granted permission or role was used for while it lasted.

Short-lived grants that were exploited and old ones that nobody needs both
show in the number of events that a grant covered.

Grants and events are never paired.  The uses of a grant are the events on its
securable before its end, less those before its start, so two places in a
running count suffice, however many grants overlap.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlens.functions.timecols import bucket_start, ts_lit
from auditlens.operators.joins import broadcast_if_small
from auditlens.operators.permissions import MEMBER, plain_name
from auditlens.policy import DEFAULT_POLICY, Policy

_TARGET = ["server", "database", "user", "securable"]
_ANYTHING = ""
_SLICE_SECONDS = 3600
# Stands for the end of grants that still hold.
_NEVER = datetime(9999, 12, 31, tzinfo=timezone.utc)


def _uses(audit: DataFrame) -> DataFrame:
    """Events that did not fail, once for everything and once per name of what they touched."""
    schema, name = plain_name("SchemaName"), plain_name("ObjectName")
    touched = F.array_distinct(F.array_compact(F.array(F.lit(_ANYTHING), name, schema, F.concat(schema, F.lit("."), name))))
    return (audit.where(F.coalesce("Succeeded", F.lit(True)) & F.col("EventTime").isNotNull())
            .select(plain_name("ServerName").alias("server"), plain_name("DatabaseName").alias("database"),
                    plain_name("UserName").alias("user"), F.explode(touched).alias("securable"), F.col("EventTime").alias("at")))


def grant_use(ledger: DataFrame, audit: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The ledger's rows with Uses, FirstUse and LastUse.

    ``ledger`` is what ``permission_ledger`` returns.  A role, or a permission
    without a securable, is used by every event of its grantee in the database.
    Grants without uses stay, with 0 and null.
    """
    columns = ledger.columns
    role = (F.col("Permission") == MEMBER) | (F.col("Securable") == "")
    grants = ledger.select(
        F.struct(*columns).alias("grant"), plain_name("ServerName").alias("server"), plain_name("DatabaseName").alias("database"),
        plain_name("Grantee").alias("user"), F.when(role, F.lit(_ANYTHING)).otherwise(plain_name("Securable")).alias("securable"),
        F.col("GrantedAt").alias("from"), F.coalesce("EndedAt", ts_lit(_NEVER)).alias("until")).checkpoint()

    wanted = broadcast_if_small(grants.select(*_TARGET).distinct(), policy.broadcast_max_rows)
    used = (_uses(audit).join(wanted, _TARGET, "left_semi").groupBy(*_TARGET, "at").agg(F.count(F.lit(1)).alias("n"))
            .withColumn("use", F.col("at")))
    edges = grants.select(*_TARGET, "grant", F.explode(F.array(
        F.struct(F.col("from").alias("at"), F.lit(True).alias("starts")),
        F.struct(F.col("until").alias("at"), F.lit(False).alias("starts")))).alias("e")).select(*_TARGET, "grant", "e.*")
    line = edges.unionByName(used, allowMissingColumns=True).withColumn("slice", bucket_start("at", _SLICE_SECONDS))

    # A busy account is spread over its hours; each hour knows what the others hold.
    by_slice = Window.partitionBy(*_TARGET)
    earlier = by_slice.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    later = by_slice.orderBy(F.desc("slice")).rowsBetween(Window.unboundedPreceding, -1)
    around = (line.groupBy(*_TARGET, "slice").agg(F.sum("n").alias("n"), F.min("use").alias("first"), F.max("use").alias("last"))
              .select(*_TARGET, "slice", F.sum("n").over(earlier).alias("n_earlier"), F.max("last").over(earlier).alias("last_earlier"),
                      F.min("first").over(later).alias("first_later")))
    # An event at the very time of an edge comes after the edge.
    within, is_use = Window.partitionBy(*_TARGET, "slice"), F.col("use").isNotNull()
    so_far = within.orderBy("at", is_use).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    from_here = within.orderBy(F.desc("at"), is_use.desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    zero = F.lit(0).cast("long")
    placed = (line.join(around, [*_TARGET, "slice"])
              .select("grant", "starts",
                      (F.coalesce(F.sum("n").over(so_far), zero) + F.coalesce("n_earlier", zero)).alias("before"),
                      F.coalesce(F.max("use").over(so_far), "last_earlier").alias("previous"),
                      F.coalesce(F.min("use").over(from_here), "first_later").alias("next"))
              .where(F.col("starts").isNotNull()))

    def at(starts: bool, value: str) -> Column:
        return F.max(F.when(F.col("starts") == starts, F.col(value)))

    counted = placed.groupBy("grant").agg((at(False, "before") - at(True, "before")).alias("Uses"),
                                          at(True, "next").alias("first"), at(False, "previous").alias("last"))
    return counted.select("grant.*", "Uses", F.when(F.col("Uses") > 0, F.col("first")).alias("FirstUse"),
                          F.when(F.col("Uses") > 0, F.col("last")).alias("LastUse"))
