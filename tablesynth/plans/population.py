"""People: generation, typed parsing, clean loads and the population build.

People files are headerless comma lines ``id,x,y,age,gender`` with LF ends and x and y
printed with exactly two decimals.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tablesynth.functions.draws import keyed_hash, new_seed
from tablesynth.operators.columns import id_range, uniform_cents
from tablesynth.operators.records import (
    PEOPLE_COLUMNS,
    append_field,
    classify_lines,
    key_lines,
    parse_people,
    parse_people_fields,
)
from tablesynth.operators.sampling import sampled_flag
from tablesynth.operators.sketches import approx_distinct
from tablesynth.operators.validation import check_people, split_people, split_reports
from tablesynth.plans import sqlparts as sql
from tablesynth.plans.lines import load_infected_lines, load_people_lines
from tablesynth.sources.files import (
    read_lines,
    read_written_lines,
    refuse_input_target,
    write_delimited,
    write_lines,
)
from tablesynth.sources.storage import computed_once, new_output_folder

log = logging.getLogger(__name__)

GENDERS = ["Male", "Female"]


def people(spark: SparkSession, n: int, seed: int | None = None, method: str = "md5") -> DataFrame:
    """n people: id 1..n, x and y uniform on [1, 10000] in cents, age 13..70, gender.

    Each column is drawn from (seed, ``people.<column>``, id), so the table is the
    same for the same seed on any cluster.
    """
    seed = new_seed() if seed is None else seed
    ids = id_range(spark, n, "id")
    gender = F.element_at(F.array(*[F.lit(g) for g in GENDERS]),
                          (F.lit(1) + F.pmod(keyed_hash(seed, "people.gender", F.col("id"), method=method),
                                             F.lit(len(GENDERS)))).cast("int"))
    return ids.select(
        "id",
        uniform_cents(seed, "people.x", [F.col("id")], 1, 10000, method).alias("x"),
        uniform_cents(seed, "people.y", [F.col("id")], 1, 10000, method).alias("y"),
        (F.lit(13) + F.pmod(keyed_hash(seed, "people.age", F.col("id"), method=method), F.lit(58)))
        .cast("int").alias("age"),
        gender.alias("gender"),
    )


def write_people(df: DataFrame, out: str) -> None:
    """People rows as ``id,x,y,age,gender`` lines: two-decimal x and y, no header, LF."""
    write_delimited(df, out, list(PEOPLE_COLUMNS), decimals=("x", "y"))


def _well_formed() -> Column:
    """False for a blank line, true for a well-formed one, and an error for any other."""
    failure = F.raise_error(F.concat(F.lit("not a people line: "), F.col("value"))).cast("boolean")
    return F.when(F.col("_blank"), False).when(F.col("_ok"), True).otherwise(failure)


def read_people(spark: SparkSession, path: str) -> DataFrame:
    """Typed people from a folder of people lines; blank lines are skipped, a malformed one fails the read."""
    return parse_people_fields(read_lines(spark, path)).where(_well_formed()).select(*PEOPLE_COLUMNS)


def people_file_generate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generate as many people as people_lines has rows, write them, read them back."""
    n = load_people_lines(spark, tables_dir).count()
    out = new_output_folder(spark, "people_file_generate")
    write_people(people(spark, n, 42), out)
    return read_people(spark, out)


class PopulationReport(NamedTuple):
    people: int
    infected: int
    infected_ids: int


def population_build_job(spark: SparkSession, out: str, n: int = 10_000_000, p: float = 0.02,
                         seed: int | None = None) -> PopulationReport:
    """Write people, their 2% infected subset and everyone flagged, under ``out``.

    Each person's columns are drawn once, for the people file. The other two are made from its
    lines: the subset keeps a person when its keyed draw is below p, and the flag is the same
    predicate, so the yes rows are exactly the infected ones without a join. A rerun with the
    same seed rewrites identical files. The counts are taken while the rows are written.
    """
    seed = new_seed() if seed is None else seed
    generated, kept, flagged_yes = Observation(), Observation(), Observation()
    write_people(people(spark, n, seed).observe(generated, F.count(F.lit(1)).alias("n")), out + "/people")
    hit = sampled_flag(p, [F.substring_index("value", ",", 1)], seed, "infected")
    lines = read_written_lines(spark, out + "/people")
    write_lines(lines.where(hit).observe(kept, F.count(F.lit(1)).alias("n")), out + "/infected")
    flagged = append_field(lines, "value", F.when(hit, F.lit("yes")).otherwise(F.lit("no")))
    # Ids are numbered from 1, so each yes line has an id of its own.
    write_lines(flagged.observe(flagged_yes, F.count_if(F.col("value").endswith(",yes")).alias("n")), out + "/flagged")
    report = PopulationReport(generated.get["n"], kept.get["n"], flagged_yes.get["n"])
    log.info("generated %d people, %d infected, %d distinct infected ids", *report)
    return report


def population_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build people, infected and flagged outputs; return flagged read back typed."""
    n = load_people_lines(spark, tables_dir).count()
    out = new_output_folder(spark, "population_build")
    population_build_job(spark, out, n, 0.02, 42)
    return read_flagged(spark, out + "/flagged")


def read_flagged(spark: SparkSession, path: str) -> DataFrame:
    """Typed flagged people: the five people columns, then ``infected``; read as ``read_people`` does."""
    lines = read_lines(spark, path)
    flag = F.substring_index("value", ",", -1)
    body = F.expr("left(value, greatest(0, length(value) - length(substring_index(value, ',', -1)) - 1))")
    split = lines.select(body.alias("value"), flag.alias("infected"))
    typed = parse_people_fields(split, keep=("infected",)).where(_well_formed())
    return typed.select(*PEOPLE_COLUMNS, "infected")


def read_people_delimited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People lines parsed into typed columns; lines that are not well formed quarantined."""
    split = parse_people(load_people_lines(spark, tables_dir))
    out = new_output_folder(spark, "read_people_delimited")
    split.quarantine.write.mode("overwrite").parquet(out + "/quarantine")
    return split.good


def write_people_delimited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed people rows rendered as comma lines, written and read back without LF."""
    rows = parse_people(load_people_lines(spark, tables_dir)).good
    out = new_output_folder(spark, "write_people_delimited")
    write_people(rows, out)
    return read_written_lines(spark, out)


def people_ingest_job(lines: DataFrame, out: str, quarantine_out: str) -> None:
    """Write the clean typed people table and its quarantine, replacing earlier loads."""
    refuse_input_target(out, lines)
    refuse_input_target(quarantine_out, lines)
    with computed_once(check_people(lines.select("value"))) as checked:
        split = split_people(checked)
        split.good.write.mode("overwrite").parquet(out)
        split.quarantine.write.mode("overwrite").parquet(quarantine_out)


def people_lines_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean people table from people lines, read back from its written folder."""
    out = new_output_folder(spark, "people_lines_ingest")
    people_ingest_job(load_people_lines(spark, tables_dir), out + "/people", out + "/quarantine")
    return spark.read.parquet(out + "/people")


def infected_ingest_job(lines: DataFrame, out: str, quarantine_out: str) -> None:
    """Write the report table (id, reported_at, copies) and the bad-line quarantine."""
    refuse_input_target(out, lines)
    refuse_input_target(quarantine_out, lines)
    with computed_once(classify_lines(lines.select("value", "reported_at"))) as classified:
        split = split_reports(classified)
        split.good.write.mode("overwrite").parquet(out)
        split.quarantine.write.mode("overwrite").parquet(quarantine_out)


def infected_lines_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports by person id and time, read back from the written table."""
    out = new_output_folder(spark, "infected_lines_ingest")
    infected_ingest_job(load_infected_lines(spark, tables_dir), out + "/reports", out + "/quarantine")
    return spark.read.parquet(out + "/reports")


def infected_distinct_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HLL estimate of the number of distinct good report keys."""
    good = key_lines(load_infected_lines(spark, tables_dir).select("value")).good
    return approx_distinct(good, "key", name="infected_ids_estimate")


# ---------------------------------------------------------------------------------
# Reference SQL (DuckDB) over the tables people_lines and infected_lines

_FIELDS = sql.people_fields_cte("pf", "people_lines")
_N_PEOPLE = "(SELECT count(*) FROM people_lines)"


def _generated_people(seed: int) -> str:
    return (f"SELECT id, {sql.cents(seed, 'people.x', 'id', 1, 10000)} AS x, "
            f"{sql.cents(seed, 'people.y', 'id', 1, 10000)} AS y, "
            f"{sql.uniform_int(seed, 'people.age', 'id', 13, 70)} AS age, "
            f"CASE {sql.h(seed, 'people.gender', 'id')} % 2 WHEN 0 THEN 'Male' ELSE 'Female' END AS gender "
            f"FROM (SELECT unnest(range(1, {_N_PEOPLE} + 1)) AS id)")


PARSED_PEOPLE_SQL = f"WITH {_FIELDS} SELECT id, x, y, age, gender FROM pf WHERE ok"

RENDERED_PEOPLE_SQL = f"""
WITH {_FIELDS}
SELECT concat_ws(',', coalesce(CAST(id AS VARCHAR), ''), coalesce(CAST(x AS VARCHAR), ''),
                 coalesce(CAST(y AS VARCHAR), ''), coalesce(CAST(age AS VARCHAR), ''),
                 coalesce(gender, '')) AS value
FROM pf WHERE ok
"""

CLEAN_PEOPLE_SQL = f"""
WITH {_FIELDS},
v AS (
  SELECT id, x, y, age,
         CASE lower({sql.stripped('gender')}) WHEN 'male' THEN 'Male' WHEN 'female' THEN 'Female' END AS gender
  FROM pf
  WHERE ok AND id IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL AND age IS NOT NULL
    AND gender IS NOT NULL AND x BETWEEN 1 AND 10000 AND y BETWEEN 1 AND 10000
    AND age BETWEEN 13 AND 70 AND lower({sql.stripped('gender')}) IN ('male', 'female')
),
r AS (SELECT DISTINCT id, x, y, age, gender FROM v)
SELECT * FROM r WHERE id IN (SELECT id FROM r GROUP BY id HAVING count(*) = 1)
"""

INFECTED_REPORTS_SQL = f"""
WITH {sql.lines_cte("i", "infected_lines", "reported_at")}
SELECT key AS id, reported_at, CAST(count(*) AS BIGINT) AS copies
FROM i WHERE kind = 'good' GROUP BY key, reported_at
"""

GENERATED_PEOPLE_SQL = _generated_people(42)

POPULATION_FLAGGED_SQL = f"""
SELECT *, CASE WHEN {sql.u(42, 'infected', 'id')} < 0.02 THEN 'yes' ELSE 'no' END AS infected
FROM ({_generated_people(42)})
"""
