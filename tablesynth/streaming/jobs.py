"""Structured Streaming jobs over report, people and purchase streams.

Each job reads rows arriving as files (a fixed schema, any number of files per
micro-batch) and keeps its progress and state in a checkpoint folder. Its results are the
changes of each batch under an output root (see ``changes.py``), so what is written follows
what arrived, and the final result does not depend on batch sizes or restarts. Bad rows of each
batch go to ``<root>/_quarantine``; a stream of their own, from the same files, finds them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesynth.operators.membership import flag_membership
from tablesynth.operators.records import BAD, GOOD, PEOPLE_DDL, classify_lines, key_lines, quarantine_rows
from tablesynth.operators.validation import CONFLICT, check_people, check_purchases
from tablesynth.sources.files import PURCHASES_DDL
from tablesynth.sources.storage import computed_once
from tablesynth.streaming.changes import keep, kept, latest, line_stream, path_exists, run_available

REPORT_LINES_DDL = "value STRING, reported_at TIMESTAMP_NTZ"
PEOPLE_LINES_DDL = "value STRING"
#: Files of checked rows that are merged at once.
VALID_FILES = 1000
REGISTRY_DDL = "id BIGINT, first_reported_at TIMESTAMP_NTZ, last_reported_at TIMESTAMP_NTZ, reports BIGINT"


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every quarantined row of a streaming job, with the batch it arrived in.

    Lines of a table that the job read before its first batch have batch -1.
    """
    if not path_exists(spark, f"{root}/_quarantine"):
        return kept(spark, root, "_quarantine", "source STRING, reason STRING, value STRING")
    return spark.read.option("mergeSchema", True).parquet(f"{root}/_quarantine")


def _keep_all(stream: DataFrame, root: str, name: str, checkpoint: str, mode: str = "append") -> None:
    """Keep what each batch of a stream adds or changes under the name."""
    run_available(stream, lambda batch, batch_id: keep(batch, root, name, batch_id), f"{checkpoint}/{name}", mode)


def _good_reports(reports: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """key and reported_at of good report lines; the bad ones go to quarantine."""
    lines = classify_lines(reports.select("value", "reported_at"))
    _keep_all(quarantine_rows(lines.where(F.col("kind") == BAD), "infected_lines", "bad key", extra=("reported_at",)), root, "_quarantine", checkpoint)
    return lines.where(F.col("kind") == GOOD).select("key", "reported_at")


def stream_distinct_count(spark: SparkSession, reports: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Keep a running count of distinct good report keys; returns the count after the last batch.

    Keys seen before are in the stream's state; a batch writes how many new ones it had.
    """
    new = key_lines(reports.select("value")).good.select("key").dropDuplicates(["key"])
    run_available(new, lambda batch, batch_id: keep(batch.agg(F.count("*").alias("new_ids")).where("new_ids > 0"), root, "counts", batch_id), checkpoint)
    return distinct_count_result(spark, root)


def distinct_count_result(spark: SparkSession, root: str) -> DataFrame:
    """One row: the running distinct count after the last batch (0 before any)."""
    return kept(spark, root, "counts", "new_ids BIGINT").agg(F.coalesce(F.sum("new_ids"), F.lit(0)).alias("infected_ids"))


def stream_registry(spark: SparkSession, reports: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Merge reports into a registry: per id its first and last report time and the number of reports."""
    entries = (_good_reports(reports, root, checkpoint).groupBy(F.col("key").alias("id"))
               .agg(F.min("reported_at").alias("first_reported_at"), F.max("reported_at").alias("last_reported_at"), F.count("*").alias("reports")))
    _keep_all(entries, root, "registry", checkpoint, "update")
    return registry_result(spark, root)


def registry_result(spark: SparkSession, root: str) -> DataFrame:
    """The registry rows: id, first_reported_at, last_reported_at, reports."""
    return latest(kept(spark, root, "registry", REGISTRY_DDL), "id")


def stream_flag(spark: SparkSession, people: DataFrame, reports: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """The people lines flagged by all reports so far.

    The people lines are keyed and written once. A batch then writes only the ids that no
    batch before it reported; the flag says whether an id is among them.
    """
    if not path_exists(spark, f"{root}/people/_SUCCESS"):
        keyed = key_lines(people.select("value"), source="people_lines")
        keep(keyed.quarantine, root, "_quarantine", -1)
        keyed.good.write.mode("overwrite").parquet(f"{root}/people")
    _keep_all(_good_reports(reports, root, checkpoint).select("key").dropDuplicates(["key"]), root, "reported", checkpoint)
    return flagged_result(spark, root)


def flagged_result(spark: SparkSession, root: str) -> DataFrame:
    """The people lines with the flags of the last batch."""
    people = spark.read.schema("key BIGINT, line STRING").parquet(f"{root}/people")
    flagged = flag_membership(people, kept(spark, root, "reported", "key BIGINT"), on="key", name="flag")
    return flagged.select(F.concat("line", F.lit(","), "flag").alias("value"))


def _stream_clean(rows: DataFrame, check: Callable[[DataFrame], DataFrame], root: str, checkpoint: str, key: str, schema: str, source: str) -> DataFrame:
    """Merge rows into a clean table, unique on the key; see ``clean_result``.

    One stream checks the rows and keeps the valid ones as they came, so that all rows of a
    conflict can be shown. Another reads these and has the least and the greatest record of each
    key in its state: they differ once the key has a conflict.
    """
    spark = rows.sparkSession

    def set_aside(batch: DataFrame, batch_id: int) -> None:
        with computed_once(check(batch)) as checked:
            keep(checked.where("reason is null").drop("reason"), root, "valid", batch_id)
            keep(checked.where("reason is not null").withColumn("source", F.lit(source)), root, "_quarantine", batch_id)

    run_available(rows, set_aside, f"{checkpoint}/rows")
    if path_exists(spark, f"{root}/valid"):
        record = F.struct(*[c.split()[0] for c in schema.split(", ")])
        valid = line_stream(spark, f"{root}/valid", schema, files_per_batch=VALID_FILES)
        _keep_all(valid.groupBy(key).agg(F.min(record).alias("least"), F.max(record).alias("greatest")), root, "records", checkpoint, "update")
    return clean_result(spark, root, key, schema)


def _records(spark: SparkSession, root: str, key: str, schema: str) -> DataFrame:
    fields = ", ".join(f"{c.split()[0]}: {c.split()[1]}" for c in schema.split(", "))
    return latest(kept(spark, root, "records", f"{key} BIGINT, least STRUCT<{fields}>, greatest STRUCT<{fields}>"), key)


def clean_result(spark: SparkSession, root: str, key: str, schema: str) -> DataFrame:
    """The clean table after the last batch: one record for each key without a conflict."""
    return _records(spark, root, key, schema).where("least = greatest").select("least.*")


def read_conflicts(spark: SparkSession, root: str, key: str, schema: str) -> DataFrame:
    """All rows of keys that came with different records, with the reason and their batch."""
    conflicts = _records(spark, root, key, schema).where("least <> greatest").select(key)
    return spark.read.option("mergeSchema", True).parquet(f"{root}/valid").join(conflicts, key, "left_semi").withColumn("reason", F.lit(CONFLICT))


def stream_clean_people(spark: SparkSession, lines: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Ingest people lines into the clean people table, batch by batch.

    A later line that makes an id conflict takes the id's row out of the table;
    ``read_conflicts`` has all its lines.
    """
    return _stream_clean(lines.select("value"), check_people, root, checkpoint, "id", PEOPLE_DDL, "people_lines")


def stream_clean_purchases(spark: SparkSession, purchases: DataFrame, customers: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Validate purchases against a fixed customers table into the clean purchases table.

    Invalid and orphan rows go to the batch quarantine; a TransID that becomes a conflict leaves
    the table. A row sent again in a later batch merges with its earlier copy.
    """
    return _stream_clean(purchases, lambda batch: check_purchases(batch, customers), root, checkpoint, "TransID", PURCHASES_DDL, "purchases")
