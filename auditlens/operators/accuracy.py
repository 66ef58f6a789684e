"""Detections measured against stored labels, so that changed rules can be judged before they go live."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.operators.enrich import classify_risk, flag_events, flag_first_time, flag_out_of_role, name_detection
from auditlens.policy import DEFAULT_AS_OF, DEFAULT_POLICY, Policy

NO_DETECTION = "None"


def detection_accuracy(labelled: DataFrame, baseline: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                       policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """DetectionName, Labelled, Detected, Agreed, Precision, Recall.

    ``labelled`` holds audit rows with their stored name in ``Label``, where
    null and empty stand for none.  ``baseline`` is the snapshot that decides
    which accesses are first ones.  Names that only one side uses stay.
    """
    flagged = flag_out_of_role(flag_events(labelled, policy), policy)
    named = name_detection(classify_risk(flag_first_time(flagged, as_of, policy, baseline), policy), policy)
    label = F.when(F.col("Label") != "", F.col("Label")).otherwise(F.lit(NO_DETECTION))
    pairs = named.groupBy(label.alias("label"), "DetectionName").agg(F.count(F.lit(1)).alias("n"))

    def counts(name: str, **of: Column) -> Column:
        zero = F.lit(0).cast("long")
        return F.struct(F.col(name).alias("name"), *[of.get(c, zero).alias(c) for c in ("Labelled", "Detected", "Agreed")])

    agreed = F.when(F.col("label") == F.col("DetectionName"), F.col("n")).otherwise(F.lit(0).cast("long"))
    sides = pairs.select(F.explode(F.array(counts("label", Labelled=F.col("n"), Agreed=agreed),
                                           counts("DetectionName", Detected=F.col("n")))).alias("s")).select("s.*")
    return (sides.where(F.col("name") != NO_DETECTION).groupBy(F.col("name").alias("DetectionName"))
            .agg(*[F.sum(c).alias(c) for c in ("Labelled", "Detected", "Agreed")])
            .select("*", F.try_divide("Agreed", "Detected").alias("Precision"), F.try_divide("Agreed", "Labelled").alias("Recall")))
