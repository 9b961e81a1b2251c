"""Reports per hour from files that arrive as a stream, with lines that come after their hour was closed set apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablesynth.operators.records import BAD, GOOD, classify_lines, quarantine_rows
from tablesynth.sources.storage import computed_once
from tablesynth.streaming.changes import keep, kept, run_available

DELIVERIES_DDL = "delivery BIGINT, value STRING, reported_at TIMESTAMP_NTZ"


def stream_reports_by_hour(spark: SparkSession, deliveries: DataFrame, root: str, checkpoint: str, delay_hours: int = 24) -> DataFrame:
    """Count good report lines per hour; returns the counts after the last batch.

    A line is late when its hour had ended ``delay_hours`` before the latest report of any lower
    delivery. Deliveries must arrive in rising order, but may be split or joined by batches in any
    way: lateness is decided by delivery, not by batch as a watermark would. All that is kept
    for this is each delivery's latest time, one row per delivery. A batch adds its own counts
    and late lines (``<root>/late``) and rewrites nothing else.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        with computed_once(classify_lines(batch)) as classified:
            good, bad = classified.where(F.col("kind") == GOOD), classified.where(F.col("kind") == BAD)
            keep(quarantine_rows(bad, "report_deliveries", "bad key", extra=("delivery", "reported_at")), root, "_quarantine", batch_id)
            keep(good.groupBy("delivery").agg(F.max("reported_at").alias("latest")), root, "latest", batch_id)
            latest = kept(spark, root, "latest", "delivery BIGINT, latest TIMESTAMP_NTZ").where(F.col("batch") <= int(batch_id))
            earlier = Window.orderBy("delivery").rowsBetween(Window.unboundedPreceding, -1)
            known = latest.groupBy("delivery").agg(F.max("latest").alias("latest")).select("delivery", F.max("latest").over(earlier).alias("known"))
            hour = F.date_trunc("hour", "reported_at").cast("timestamp_ntz")
            closed = F.col("hour") + F.make_dt_interval(hours=F.lit(delay_hours + 1))
            # One row per delivery, so this side is small.
            judged = good.withColumn("hour", hour).join(F.broadcast(known), "delivery").withColumn("late", F.coalesce(closed <= F.col("known"), F.lit(False)))
            keep(judged.groupBy("hour").agg(F.count_if(~F.col("late")).alias("reports"), F.count_if("late").alias("late_reports")), root, "hours", batch_id)
            keep(judged.where("late").select("delivery", "value", "reported_at"), root, "late", batch_id)

    run_available(deliveries.select("delivery", "value", "reported_at"), handle, checkpoint)
    return reports_by_hour(spark, root)


def reports_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """hour, reports and late_reports as of the last batch."""
    hours = kept(spark, root, "hours", "hour TIMESTAMP_NTZ, reports BIGINT, late_reports BIGINT")
    return hours.groupBy("hour").agg(F.sum("reports").alias("reports"), F.sum("late_reports").alias("late_reports"))
