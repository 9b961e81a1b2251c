"""Jobs over people and infected-report line files.

Both inputs are tables of opaque text lines (one ``value`` column; report lines also
carry ``reported_at``). A line's key is the integer before its first comma, after
stripping white space; blank lines are skipped and lines without a key are bad and go
to quarantine with their source. Fields after the key are never parsed here.

Every job is a plain DataFrame plan. Key sets are deduplicated before they are
joined, so the hot reported person costs one row per task before the shuffle.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesynth.operators.membership import (
    count_distinct_keys,
    distinct_keys,
    flag_membership,
    with_members,
    without_members,
)
from tablesynth.operators.records import (
    BAD,
    BLANK,
    GOOD,
    classify_lines,
    key_lines,
    split_keyed,
)
from tablesynth.operators.sampling import FILE_COL, ROW_COL, exact_sample, sampled_flag, with_file_position
from tablesynth.plans import sqlparts as sql
from tablesynth.sources.files import number_lines, read_written_lines, refuse_input_target, write_lines
from tablesynth.sources.storage import computed_once, new_output_folder, read_named_table, written

log = logging.getLogger(__name__)

PEOPLE_LINES_DDL = "value STRING"
REPORT_LINES_DDL = "value STRING, reported_at TIMESTAMP_NTZ"


def load_people_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The people_lines table of a folder of tables, with its fixed schema."""
    return read_named_table(spark, tables_dir, "people_lines", PEOPLE_LINES_DDL)


def load_infected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The infected_lines table of a folder of tables, with its fixed schema."""
    return read_named_table(spark, tables_dir, "infected_lines", REPORT_LINES_DDL)


def infected_keys(infected: DataFrame) -> DataFrame:
    """Distinct keys of the good report lines, as ``id``."""
    return distinct_keys(key_lines(infected.select("value")).good, "key", "id")


# ---------------------------------------------------------------------------------
# Flagging people by the infected reports


class FlagResult(NamedTuple):
    flagged: DataFrame      # value: stripped people line + ",yes" / ",no"
    quarantine: DataFrame   # source, reason, value


def flag_people(people: DataFrame, infected: DataFrame) -> FlagResult:
    """Every good people line, stripped, with ``,yes`` when any good report names its key."""
    return flag_classified(classify_lines(people.select("value")), classify_lines(infected.select("value")))


def flag_classified(people: DataFrame, infected: DataFrame) -> FlagResult:
    """``flag_people`` over line tables already passed through ``classify_lines``."""
    p = split_keyed(people, source="people_lines")
    i = split_keyed(infected, source="infected_lines")
    marked = flag_membership(p.good, i.good, on="key", name="infected")
    flagged = marked.select(F.concat(F.col("line"), F.lit(","), F.col("infected")).alias("value"))
    return FlagResult(flagged, p.quarantine.unionByName(i.quarantine))


def flag_people_job(people: DataFrame, infected: DataFrame, out: str, quarantine_out: str) -> int:
    """Write the flagged people lines (LF, headerless) and the quarantine.

    Refuses an output folder that holds one of its inputs before writing anything.
    Returns the number of distinct good infected keys, which it also logs.
    """
    refuse_input_target(out, people, infected)
    refuse_input_target(quarantine_out, people, infected)
    # Each input is scanned and keyed once; the flagged lines, the quarantine and
    # the count all read the kept keyed lines.
    with computed_once(classify_lines(people.select("value"))) as p, \
            computed_once(classify_lines(infected.select("value"))) as i:
        result = flag_classified(p, i)
        write_lines(result.flagged, out)
        result.quarantine.write.mode("overwrite").parquet(quarantine_out)
        n = count_distinct_keys(split_keyed(i).good, "key").first()[0]
    log.info("number of infected people: %d", n)
    return int(n)


def people_infected_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged people lines written to a fresh folder and read back."""
    out = new_output_folder(spark, "people_infected_flag")
    flag_people_job(load_people_lines(spark, tables_dir), load_infected_lines(spark, tables_dir),
                    out + "/flagged", out + "/quarantine")
    return read_written_lines(spark, out + "/flagged")


# ---------------------------------------------------------------------------------
# Key sets and counts


def infected_count(infected: DataFrame) -> DataFrame:
    """One row: the number of distinct good report keys (``007`` and ``7`` once)."""
    return count_distinct_keys(key_lines(infected.select("value")).good, "key", "infected_ids")


def infected_count_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct count of person ids named by good report lines."""
    return infected_count(load_infected_lines(spark, tables_dir))


def distinct_infected_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct person ids named by good report lines."""
    return infected_keys(load_infected_lines(spark, tables_dir))


def key_lines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People lines as (integer key, stripped line); bad lines are quarantined."""
    split = key_lines(load_people_lines(spark, tables_dir), source="people_lines")
    out = new_output_folder(spark, "key_lines")
    split.quarantine.write.mode("overwrite").parquet(out + "/quarantine")
    return split.good.select("key", "line")


def people_by_reports(people: DataFrame, infected: DataFrame, reported: bool) -> DataFrame:
    """Good people lines (id, stripped line) whose key was (or was never) reported."""
    p = key_lines(people.select("value")).good.select(F.col("key").alias("id"), "line")
    i = key_lines(infected.select("value")).good
    pick = with_members if reported else without_members
    return pick(p, i, on="id", member_key="key")


def infected_people_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People lines whose id was reported infected."""
    return people_by_reports(load_people_lines(spark, tables_dir),
                             load_infected_lines(spark, tables_dir), True)


def uninfected_people_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People lines whose id was never reported infected."""
    return people_by_reports(load_people_lines(spark, tables_dir),
                             load_infected_lines(spark, tables_dir), False)


def strangers(people: DataFrame, infected: DataFrame) -> DataFrame:
    """Reported ids that match no good people line, with report count and first time.

    Reports are aggregated per id first (partial aggregation), so the anti join sees
    one row per reported id.
    """
    reports = (key_lines(infected.select("value", "reported_at"), keep=("reported_at",)).good
               .groupBy(F.col("key").alias("id"))
               .agg(F.count(F.lit(1)).alias("reports"), F.min("reported_at").alias("first_reported_at")))
    people_keys = key_lines(people.select("value")).good
    return without_members(reports, people_keys, on="id", member_key="key")


def infected_strangers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported ids unknown among people, with how often and how early reported."""
    return strangers(load_people_lines(spark, tables_dir), load_infected_lines(spark, tables_dir))


RECONCILE_COLUMNS = ["people_good", "people_blank", "people_bad", "infected_good", "infected_blank",
                     "infected_bad", "yes_rows", "no_rows", "infected_ids", "infected_ids_matched",
                     "infected_ids_unmatched"]


def reconcile(people: DataFrame, infected: DataFrame) -> DataFrame:
    """One row of counts tying the people and infected files together.

    Each file is scanned once: its lines are counted per (kind, key), an aggregate
    that is partial before its shuffle, so a hot key costs one row per task. The two
    counts are joined full outer on the key, which is unique on both sides (blank
    and bad lines have no key, so they never match and pass through on their side),
    and one aggregate over the join gives every count.
    """
    def by_key(df: DataFrame, prefix: str) -> DataFrame:
        return (classify_lines(df.select("value")).groupBy("kind", "key")
                .agg(F.count(F.lit(1)).alias("n"))
                .select(*[F.col(c).alias(f"{prefix}_{c}") for c in ("kind", "key", "n")]))

    both = by_key(people, "p").join(by_key(infected, "i"), F.col("p_key") == F.col("i_key"), "full_outer")
    person, reported = F.col("p_kind") == GOOD, F.col("i_kind") == GOOD
    no_person, no_report = F.col("p_kind").isNull(), F.col("i_kind").isNull()

    def lines(prefix: str, kind: str) -> Column:
        return F.sum(F.when(F.col(f"{prefix}_kind") == kind, F.col(f"{prefix}_n")))

    counts = [
        lines("p", GOOD), lines("p", BLANK), lines("p", BAD),
        lines("i", GOOD), lines("i", BLANK), lines("i", BAD),
        F.sum(F.when(person & reported, F.col("p_n"))),
        F.sum(F.when(person & no_report, F.col("p_n"))),
        F.count_if(reported),
        F.count_if(reported & person),
        F.count_if(reported & no_person),
    ]
    return both.agg(*[F.coalesce(c, F.lit(0)).cast("bigint").alias(name)
                      for c, name in zip(counts, RECONCILE_COLUMNS, strict=True)])


def flag_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line, flag and id counts reconciling the people and infected files."""
    return reconcile(load_people_lines(spark, tables_dir), load_infected_lines(spark, tables_dir))


# ---------------------------------------------------------------------------------
# Sampling lines


def sample_lines(lines: DataFrame, p: float, seed: int, tag: str = "infected") -> DataFrame:
    """Lines kept independently with probability p, keyed on their file position.

    ``lines`` must be a direct Parquet scan (see ``with_file_position``). Identical
    lines in different positions get independent chances; the kept set is the same
    on every run and partitioning.
    """
    pos = with_file_position(lines)
    return pos.where(sampled_flag(p, [F.col(FILE_COL), F.col(ROW_COL)], seed, tag)).drop(FILE_COL, ROW_COL)


def infected_subset_job(lines: DataFrame, out: str, p: float = 0.02, seed: int = 42) -> None:
    """Write the sampled lines unchanged as a text folder, replacing the target."""
    write_lines(sample_lines(lines.select("value"), p, seed), out)


def text_sample_job(lines: DataFrame, out: str, p: float = 0.02, seed: int = 42) -> DataFrame:
    """Write a sample of a text file's lines in their order; returns it as line_no and value.

    ``lines`` must be a direct text scan. Each line is kept independently with probability
    p, by a draw on its number, so the sample depends on the file and the seed alone.
    """
    refuse_input_target(out, lines)
    numbered = number_lines(lines)
    kept = written(numbered.where(sampled_flag(p, [F.col("line_no")], seed, "infected")), "text_sample")
    write_lines(kept.orderBy("line_no"), out)
    return kept


def infected_subset_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A 2% Bernoulli sample of people lines, written and read back byte for byte."""
    out = new_output_folder(spark, "infected_subset_sample")
    infected_subset_job(load_people_lines(spark, tables_dir), out, 0.02, 42)
    return read_written_lines(spark, out)


def people_exact_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly 2% of the people lines, rounded down, written unchanged and read back."""
    lines = load_people_lines(spark, tables_dir)
    out = new_output_folder(spark, "people_exact_sample")
    write_lines(exact_sample(lines, lines.count() // 50, 42), out)
    return read_written_lines(spark, out)


def sample_then_flag(lines: DataFrame, p: float, seed: int, tag: str = "infected") -> tuple[DataFrame, DataFrame]:
    """(flagged, quarantine): sample rows by position, then flag every good line by key.

    ``sampled`` tells whether this very row was kept; ``value`` ends in ``,yes`` when
    any row with an equal key was kept.
    """
    return flag_sampled(sampled_lines(lines, p, seed, tag))


def sampled_lines(lines: DataFrame, p: float, seed: int, tag: str = "infected") -> DataFrame:
    """Lines classified by key (see ``classify_lines``), with ``sampled`` per row."""
    pos = with_file_position(lines.select("value"))
    marked = pos.withColumn("sampled", sampled_flag(p, [F.col(FILE_COL), F.col(ROW_COL)], seed, tag))
    return classify_lines(marked.drop(FILE_COL, ROW_COL))


def flag_sampled(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``sample_then_flag`` over the rows of ``sampled_lines``."""
    split = split_keyed(classified, source="people_lines", keep=("sampled",))
    kept = split.good.where(F.col("sampled"))
    flagged = flag_membership(split.good, kept, on="key", name="infected")
    out = flagged.select(F.concat(F.col("line"), F.lit(","), F.col("infected")).alias("value"), "sampled")
    return out, split.quarantine.drop("sampled")


def sample_then_flag_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag every people line by whether its id is among a 2% row sample's ids."""
    out = new_output_folder(spark, "sample_then_flag_people")
    # The lines are scanned, drawn and keyed once for the flagged table and the quarantine.
    with computed_once(sampled_lines(load_people_lines(spark, tables_dir), 0.02, 42)) as classified:
        flagged, quarantine = flag_sampled(classified)
        flagged.write.mode("overwrite").parquet(out + "/flagged")
        quarantine.write.mode("overwrite").parquet(out + "/quarantine")
    return spark.read.parquet(out + "/flagged")


# ---------------------------------------------------------------------------------
# Plain line I/O


def sorted_lines_job(lines: DataFrame, out: str, quarantine_out: str) -> None:
    """Write the good lines by rising key, then by their bytes, over all files in name order.

    Copies of one line are told apart by their place in the input, so that a line which
    makes up much of the table still spreads over many tasks.
    """
    refuse_input_target(out, lines)
    refuse_input_target(quarantine_out, lines)
    split = key_lines(lines.select("value", F.monotonically_increasing_id().alias("at")), source="people_lines", keep=("at",))
    write_lines(split.good.orderBy("key", "line", "at"), out, "line")
    split.quarantine.drop("at").write.mode("overwrite").parquet(quarantine_out)


def people_file_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People lines written in id order, read back with their position over all files."""
    out = new_output_folder(spark, "people_file_sorted")
    sorted_lines_job(load_people_lines(spark, tables_dir), out + "/people", out + "/quarantine")
    return number_lines(read_written_lines(spark, out + "/people")).withColumnRenamed("line_no", "position")


def write_lines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People lines written unchanged to a text folder and read back split at LF."""
    out = new_output_folder(spark, "write_lines")
    write_lines(load_people_lines(spark, tables_dir), out)
    return read_written_lines(spark, out)


# ---------------------------------------------------------------------------------
# Reference SQL (DuckDB) over the tables people_lines and infected_lines

_P = sql.lines_cte("p", "people_lines")
_I = sql.lines_cte("i", "infected_lines", "reported_at")

PEOPLE_FLAGGED_SQL = f"""
WITH {_P}, {_I}, ik AS (SELECT DISTINCT key FROM i WHERE kind = 'good')
SELECT p.line || ',' || CASE WHEN ik.key IS NULL THEN 'no' ELSE 'yes' END AS value
FROM p LEFT JOIN ik ON p.key = ik.key WHERE p.kind = 'good'
"""

INFECTED_ID_COUNT_SQL = f"""
WITH {_I} SELECT CAST(count(DISTINCT key) AS BIGINT) AS infected_ids FROM i WHERE kind = 'good'
"""

INFECTED_IDS_SQL = f"WITH {_I} SELECT DISTINCT key AS id FROM i WHERE kind = 'good'"

PEOPLE_KEYED_LINES_SQL = f"WITH {_P} SELECT key, line FROM p WHERE kind = 'good'"

INFECTED_PEOPLE_SQL = f"""
WITH {_P}, {_I}
SELECT key AS id, line FROM p
WHERE kind = 'good' AND EXISTS (SELECT 1 FROM i WHERE i.kind = 'good' AND i.key = p.key)
"""

UNINFECTED_PEOPLE_SQL = f"""
WITH {_P}, {_I}
SELECT key AS id, line FROM p
WHERE kind = 'good' AND NOT EXISTS (SELECT 1 FROM i WHERE i.kind = 'good' AND i.key = p.key)
"""

STRANGER_REPORTS_SQL = f"""
WITH {_P}, {_I}
SELECT key AS id, CAST(count(*) AS BIGINT) AS reports, min(reported_at) AS first_reported_at
FROM i WHERE kind = 'good'
  AND NOT EXISTS (SELECT 1 FROM p WHERE p.kind = 'good' AND p.key = i.key)
GROUP BY key
"""

RECONCILE_COUNTS_SQL = f"""
WITH {_P}, {_I},
ik AS (SELECT DISTINCT key FROM i WHERE kind = 'good'),
pk AS (SELECT DISTINCT key FROM p WHERE kind = 'good')
SELECT
  (SELECT CAST(count(*) AS BIGINT) FROM p WHERE kind = 'good') AS people_good,
  (SELECT CAST(count(*) AS BIGINT) FROM p WHERE kind = 'blank') AS people_blank,
  (SELECT CAST(count(*) AS BIGINT) FROM p WHERE kind = 'bad') AS people_bad,
  (SELECT CAST(count(*) AS BIGINT) FROM i WHERE kind = 'good') AS infected_good,
  (SELECT CAST(count(*) AS BIGINT) FROM i WHERE kind = 'blank') AS infected_blank,
  (SELECT CAST(count(*) AS BIGINT) FROM i WHERE kind = 'bad') AS infected_bad,
  (SELECT CAST(count(*) AS BIGINT) FROM p WHERE kind = 'good' AND key IN (SELECT key FROM ik)) AS yes_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM p WHERE kind = 'good' AND key NOT IN (SELECT key FROM ik)) AS no_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM ik) AS infected_ids,
  (SELECT CAST(count(*) AS BIGINT) FROM ik WHERE key IN (SELECT key FROM pk)) AS infected_ids_matched,
  (SELECT CAST(count(*) AS BIGINT) FROM ik WHERE key NOT IN (SELECT key FROM pk)) AS infected_ids_unmatched
"""

SORTED_PEOPLE_SQL = f"""
WITH {_P} SELECT row_number() OVER (ORDER BY key, encode(line)) AS position, line AS value FROM p WHERE kind = 'good'
"""

PEOPLE_LINE_VALUES_SQL = "SELECT value FROM people_lines"
