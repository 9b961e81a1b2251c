"""Who was exposed to reported people, and which reported people form one outbreak."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesynth.operators.components import connected_components
from tablesynth.operators.numbering import broadcast_if_small
from tablesynth.operators.records import classify_lines
from tablesynth.operators.validation import check_people, clean_people, split_people, split_reports
from tablesynth.plans.lines import infected_keys, load_infected_lines, load_people_lines
from tablesynth.plans.profiles import PERSONS_CTES, contacts
from tablesynth.sources.files import refuse_input_target
from tablesynth.sources.storage import computed_once, new_output_folder, written

#: More than the number of cells on one axis.
_CELLS = 1 << 31
#: Strips of a cell whose outermost people are compared first.
STRIPS = 8


def squared(dx: Column, dy: Column) -> Column:
    return dx * dx + dy * dy


def beyond(low: Column, high: Column, other_low: Column, other_high: Column) -> Column:
    """How far two ranges are apart, 0 if they meet."""
    return F.greatest(other_low - high, low - other_high, F.lit(0))


def near_cells(points: DataFrame, limit: int) -> DataFrame:
    """Pairs a, b of cells at most two apart, each once, with the bounds of their people if these are within the limit.

    ``column`` tells whether both are in one column of cells; b is the upper one then, else the one to the right.
    """
    bounds = F.struct(F.min("x").alias("left"), F.max("x").alias("right"), F.min("y").alias("low"), F.max("y").alias("high"))
    cells = written(points.groupBy("node", "cx", "cy").agg(bounds.alias("box")), "cells")
    shifts = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in range(3) for j in range(-2, 3) if (i, j) > (0, 0)])
    near = (cells.select(F.col("node").alias("a"), F.col("box").alias("a_box"), "cx", "cy", F.explode(shifts).alias("to"))
            .select("a", "a_box", (F.col("to.i") == 0).alias("column"), (F.col("cx") + F.col("to.i")).alias("cx"), (F.col("cy") + F.col("to.j")).alias("cy")))
    gap = squared(*[beyond(*[F.col(f"{box}.{end}") for box in ("a_box", "b_box") for end in ends]) for ends in (("left", "right"), ("low", "high"))])
    return (near.join(cells.select(F.col("node").alias("b"), F.col("box").alias("b_box"), "cx", "cy"), ["cx", "cy"])
            .where(gap <= limit * limit).drop("cx", "cy"))


def linked_cells(points: DataFrame, pairs: DataFrame, limit: int, strip: int = 1) -> DataFrame:
    """Those pairs a, b of near cells that have people within the limit of each other.

    Only people who face the other cell count: in each strip towards it, a's last and b's
    first. Strips of one hundredth miss no link. Wider ones are fewer, and what they find is
    true, but they can miss links.
    """
    found = []
    for along, across, column in (("x", "y", False), ("y", "x", True)):
        end, chosen = F.struct(along, across), pairs.where(F.col("column") == column)
        ends = points.groupBy("node", F.floor(F.col(across) / strip)).agg(F.min(end).alias("first"), F.max(end).alias("last"))
        outside = lambda p, box: squared(beyond(F.col(f"{p}.x"), F.col(f"{p}.x"), F.col(f"{box}.left"), F.col(f"{box}.right")),
                                         beyond(F.col(f"{p}.y"), F.col(f"{p}.y"), F.col(f"{box}.low"), F.col(f"{box}.high")))
        facing = lambda cell, p, other: (chosen.join(ends.select(F.col("node").alias(cell), p), cell)
                                         .where(outside(p, f"{other}_box") <= limit * limit).select("a", "b", p))
        apart = squared(F.col("first.x") - F.col("last.x"), F.col("first.y") - F.col("last.y"))
        found.append(facing("a", "last", "b").join(facing("b", "first", "a"), ["a", "b"]).where(apart <= limit * limit).select("a", "b").distinct())
    return found[0].union(found[1])


def outbreak_clusters(people: DataFrame, reported: DataFrame, distance: int = 100) -> DataFrame:
    """Reported people with the least id and the size of their cluster.

    People at most ``distance`` apart are linked, and so are those joined by a chain of
    links. The plane is cut into cells so small that all people in one are linked. What is
    left is to link cells, at most two apart. A few people of each cell settle that where
    there are many; all who face each other are compared only between cells that are
    still in different clusters.
    """
    limit = distance * 100
    side = isqrt(limit * limit // 2) + 1
    hundredths = lambda c: (F.col(c) * 100).cast("bigint").alias(c)
    cell = lambda c: F.floor(F.col(c) / F.lit(side)).alias(f"c{c}")
    points = written(people.join(reported, "id", "left_semi").select("id", hundredths("x"), hundredths("y"))
                     .select("*", cell("x"), cell("y")).withColumn("node", F.col("cx") * _CELLS + F.col("cy")), "reported_people")
    pairs = written(near_cells(points, limit), "near_cells")
    links = written(linked_cells(points, pairs, limit, strip=side // STRIPS + 1), "links")
    roots = connected_components(links)
    root_of = lambda c: roots.select(F.col("node").alias(c), F.col("root").alias(f"{c}_root"))
    apart = (pairs.join(root_of("a"), "a", "left").join(root_of("b"), "b", "left")
             .where(F.coalesce("a_root", "a") != F.coalesce("b_root", "b")).select(pairs.columns))
    links = links.union(linked_cells(points, written(apart, "near_cells"), limit))
    placed = (points.select("id", "node").join(connected_components(links), "node", "left")
              .select("id", F.coalesce("root", "node").alias("root")))
    clusters = placed.groupBy("root").agg(F.min("id").alias("cluster_id"), F.count("*").alias("cluster_size"))
    return placed.join(clusters, "root").select("id", "cluster_id", "cluster_size")


def traced_contacts(people: DataFrame, reports: DataFrame, distance: int = 20) -> DataFrame:
    """Everyone whom a chain of people at most ``distance`` apart joins to a reported person.

    steps is the least number of links of such a chain, source_id the reported person at its
    end, of several the one of least id. The search goes one step at a time. Who is near the
    people of the last step is of that step, of the one before, or new; so only these two are
    left out, and only people in cells around the last step are looked at. There are as many
    passes over the people as the longest chain has links.
    """
    width = distance * 100
    cell = lambda c: F.floor(F.col(c) / F.lit(width))
    around = lambda c: F.explode(F.sequence(cell(c) - 1, cell(c) + 1))
    placed = written(people.select("id", *[(F.col(c) * 100).cast("bigint").alias(c) for c in ("x", "y")])
                     .withColumns({"cx": cell("x"), "cy": cell("y")}), "people")
    last = written(placed.join(reports.select("id"), "id", "left_semi").withColumn("source_id", F.col("id")), "traced")
    before, found = last.limit(0), []
    while not last.isEmpty():
        found.append(last.select("id", F.lit(len(found)).alias("steps"), "source_id"))
        # Of people at one point, only the least source matters.
        ends = (last.groupBy(F.col("x").alias("near_x"), F.col("y").alias("near_y")).agg(F.min("source_id").alias("source_id"))
                .withColumn("cx", around("near_x")).withColumn("cy", around("near_y")))
        others = placed.join(broadcast_if_small(ends.select("cx", "cy").distinct()), ["cx", "cy"], "left_semi")
        new = others.join(last.select("id").union(before.select("id")), "id", "left_anti")
        near = new.join(ends, ["cx", "cy"]).where(squared(F.col("x") - F.col("near_x"), F.col("y") - F.col("near_y")) <= width * width)
        before, last = last, written(near.groupBy(placed.columns).agg(F.min("source_id").alias("source_id")), "traced")
    return reduce(DataFrame.union, found, last.select("id", F.lit(0).alias("steps"), "source_id"))


def notices(people: DataFrame, reports: DataFrame, distance: int = 20) -> DataFrame:
    """One row per person who is not reported but was near someone who is.

    ``reports`` has id and reported_at. The nearest of several at equal distance is the one
    of least id.
    """
    first = reports.groupBy("id").agg(F.min("reported_at").alias("reported_at"))
    near = contacts(people, first.select("id"), distance).join(first.withColumnRenamed("id", "infected_id"), "infected_id")
    nearest: Column = F.min(F.struct("distance", "infected_id"))
    return (near.groupBy(F.col("contact_id").alias("id"))
            .agg(F.count("*").alias("reported_contacts"), nearest.alias("nearest"), F.min("reported_at").alias("first_reported_at"))
            .join(first.select("id"), "id", "left_anti")
            .select("id", "reported_contacts", F.col("nearest.infected_id").alias("nearest_id"), "first_reported_at"))


def exposure_job(people_lines: DataFrame, infected_lines: DataFrame, out: str, quarantine_out: str,
                 find: Callable[[DataFrame, DataFrame], DataFrame] = notices) -> None:
    """Write what ``find`` makes of people and reports, and the lines of both inputs that cannot be used, replacing an earlier run."""
    refuse_input_target(out, people_lines, infected_lines)
    refuse_input_target(quarantine_out, people_lines, infected_lines)
    with computed_once(check_people(people_lines.select("value"))) as checked, \
            computed_once(classify_lines(infected_lines.select("value", "reported_at"))) as classified:
        people, reports = split_people(checked), split_reports(classified)
        find(people.good, reports.good).write.mode("overwrite").parquet(out)
        (people.quarantine.unionByName(reports.quarantine, allowMissingColumns=True)
         .write.mode("overwrite").parquet(quarantine_out))


def infected_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported people by outbreak: chains of people at most 100 apart."""
    return outbreak_clusters(clean_people(load_people_lines(spark, tables_dir)).good,
                             infected_keys(load_infected_lines(spark, tables_dir)))


def exposure_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From raw people and report lines to the written notices, read back."""
    out = new_output_folder(spark, "exposure_notices")
    exposure_job(load_people_lines(spark, tables_dir), load_infected_lines(spark, tables_dir), out + "/notices", out + "/quarantine")
    return spark.read.parquet(out + "/notices")


def contact_tracing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From raw people and report lines to the written table of contacts of contacts, read back."""
    out = new_output_folder(spark, "contact_tracing")
    exposure_job(load_people_lines(spark, tables_dir), load_infected_lines(spark, tables_dir), out + "/traced", out + "/quarantine", traced_contacts)
    return spark.read.parquet(out + "/traced")


# ---------------------------------------------------------------------------------
# Reference SQL (DuckDB) over the same tables

_POINTS = "c AS (SELECT id, reported, CAST(x * 100 AS BIGINT) AS x, CAST(y * 100 AS BIGINT) AS y FROM persons)"
_SQUARE = "(p.x - q.x) * (p.x - q.x) + (p.y - q.y) * (p.y - q.y)"

CLUSTERS_SQL = f"""
WITH RECURSIVE {PERSONS_CTES}, {_POINTS},
links AS (SELECT p.id AS a, q.id AS b FROM c AS p JOIN c AS q ON p.reported AND q.reported AND {_SQUARE} <= 100000000),
reach(id, other) AS (SELECT a, b FROM links UNION SELECT reach.id, links.b FROM reach JOIN links ON other = a)
SELECT id, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY id
"""

NOTICES_SQL = f"""
WITH {PERSONS_CTES}, {_POINTS},
first AS (SELECT key, min(reported_at) AS earliest FROM i WHERE kind = 'good' GROUP BY key)
SELECT q.id, count(*) AS reported_contacts, arg_min(p.id, ({_SQUARE}, p.id)) AS nearest_id, min(earliest) AS first_reported_at
FROM c AS p JOIN c AS q ON p.reported AND NOT q.reported AND {_SQUARE} <= 4000000 JOIN first ON p.id = key
GROUP BY q.id
"""

TRACING_SQL = f"""
WITH RECURSIVE {PERSONS_CTES}, {_POINTS},
links AS MATERIALIZED (SELECT p.id AS a, q.id AS b FROM c AS p JOIN c AS q ON p.id <> q.id AND {_SQUARE} <= 4000000),
traced(id, steps, source_id) USING KEY (id) AS (
  SELECT id, 0, id FROM c WHERE reported
  UNION
  SELECT b, steps + 1, min(source_id) FROM traced JOIN links ON a = id
  WHERE b NOT IN (SELECT id FROM recurring.traced) GROUP BY b, steps)
SELECT id, steps, source_id FROM traced
"""
