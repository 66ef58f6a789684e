"""Statements whose shape an account never ran before.

Applications repeat the same few statements with other values.  A new shape
is a sign of SQL injection or of data taken out by hand.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.functions.timecols import ts_lit
from auditlens.functions.tsql import shaped
from auditlens.operators.incidents import account_name
from auditlens.policy import DEFAULT_AS_OF


def new_query_shapes(audit: DataFrame, as_of: datetime = DEFAULT_AS_OF, recent: timedelta = timedelta(days=1)) -> DataFrame:
    """Account, Shape, Events, FirstSeen, OtherAccounts: shapes that are new in the last ``recent``.

    OtherAccounts is how many other accounts ran the shape earlier.  Rows
    without an account or a statement are left out.
    """
    since = ts_lit(as_of - recent)
    old, now = F.col("EventTime") <= since, (F.col("EventTime") > since) & (F.col("EventTime") <= ts_lit(as_of))
    known = (audit.where(F.col("EventTime") <= ts_lit(as_of))
             .select(account_name().alias("Account"), shaped("Statement").alias("Shape"), "EventTime")
             .where((F.col("Account") != "") & (F.col("Shape") != ""))
             .groupBy("Account", "Shape").agg(F.bool_or(old).alias("old"), F.count_if(now).alias("Events"),
                                              F.min(F.when(now, F.col("EventTime"))).alias("FirstSeen")).checkpoint())
    others = known.where("old").groupBy("Shape").agg(F.count(F.lit(1)).alias("others"))
    return known.where("not old").join(others, "Shape", "left").select(
        "Account", "Shape", "Events", "FirstSeen", F.coalesce("others", F.lit(0)).cast("long").alias("OtherAccounts"))
