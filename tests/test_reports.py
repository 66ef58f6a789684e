"""Reports over made-up events."""

from pyspark.sql import functions as F

from auditlens.operators.reports import newest_first
from tests.conftest import audit_rows


def test_a_sorted_report_works_out_its_events_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def note(name):
        seen.add(1)
        return name

    rows = audit_rows(spark, [{"UserName": f"u{n}"} for n in range(40)]).repartition(4).select("EventTime", "UserName")
    found = newest_first(rows.withColumn("UserName", F.udf(note)("UserName"))).collect()
    assert [r.UserName for r in found] == sorted(f"u{n}" for n in range(40))
    assert seen.value == 40
