"""Policy lookups derived from the access-profile and sensitive-catalogue tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _strip(col):
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def policy_lookups(profiles: DataFrame, catalog: DataFrame) -> DataFrame:
    """Working-hours, role-scope and sensitive-object lookup rows (distinct).

    Columns: lookup ('hours', 'scope' or 'sensitive'), name, value, start_hour,
    end_hour.  Names are kept as written for hours and scope; the catalogue
    is matched by lower-cased, trimmed object name.
    """
    hours = profiles.select(F.lit("hours").alias("lookup"), F.col("UserName").alias("name"),
                            F.lit(None).cast("string").alias("value"),
                            F.col("NormalWorkingHoursStart").cast("int").alias("start_hour"),
                            F.col("NormalWorkingHoursEnd").cast("int").alias("end_hour"))
    scope = (profiles.where(F.col("ExpectedSchemas").isNotNull())
             .select(F.col("UserName").alias("name"),
                     F.explode(F.split(F.col("ExpectedSchemas"), ",")).alias("_item"))
             .select(F.lit("scope").alias("lookup"), "name", _strip(F.col("_item")).alias("value"),
                     F.lit(None).cast("int").alias("start_hour"),
                     F.lit(None).cast("int").alias("end_hour"))
             .where(F.col("value") != ""))
    sensitive = catalog.select(F.lit("sensitive").alias("lookup"),
                               F.lower(_strip(F.col("ObjectName"))).alias("name"),
                               F.lower(_strip(F.col("SensitivityLevel"))).alias("value"),
                               F.lit(None).cast("int").alias("start_hour"),
                               F.lit(None).cast("int").alias("end_hour"))
    return hours.unionByName(scope).unionByName(sensitive).distinct()
