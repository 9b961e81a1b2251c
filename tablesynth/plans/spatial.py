"""Who is nearest to whom on the plane, and cells that hold few people each."""

from __future__ import annotations

from functools import reduce
from math import ceil, pi, sqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablesynth.operators.validation import clean_people
from tablesynth.plans.lines import infected_keys, load_infected_lines, load_people_lines
from tablesynth.plans.population import CLEAN_PEOPLE_SQL
from tablesynth.plans.profiles import PERSONS_CTES, PLANE_SIDE
from tablesynth.sources.storage import written

#: Reported people that a cell of the first search should hold at most, for each neighbour asked for.
CROWDED = 32


def in_hundredths(column: str) -> Column:
    return (F.col(column) * 100).cast("bigint").alias(column)


def first_width(known: DataFrame, k: int) -> int:
    """A width of cells, in hundredths, at which most people find k neighbours in the cells around them.

    It follows from the number of reported people, and is halved until their densest cell is not crowded.
    """
    total = known.count()
    width = ceil(100 * PLANE_SIDE * min(1, sqrt(3 * k / (pi * max(total, 1)))))
    while width > 1:
        cell = [F.floor(F.col(c) / width) for c in ("near_x", "near_y")]
        densest = known.groupBy(*cell).count().agg(F.max("count")).first()[0]
        if (densest or 0) <= CROWDED * k:
            break
        width = ceil(width / 2)
    return width


def nearest_reported(people: DataFrame, reported: DataFrame, k: int = 3) -> DataFrame:
    """The k reported people nearest to each person, by distance and then by id; fewer where there are fewer.

    A person is compared with the reported people of the nine cells around them. What lies
    beyond is farther away than a cell is wide. So whoever has k neighbours within that distance
    is done, and only the others search again, in cells twice as wide. People in crowded places
    are done while cells are small; those far from everyone are few by the time cells are large.
    """
    left = written(people.select("id", in_hundredths("x"), in_hundredths("y")), "people")
    known = left.join(reported, "id", "left_semi").select(F.col("id").alias("infected_id"), F.col("x").alias("near_x"), F.col("y").alias("near_y"))
    # Of those at one point, one more than k can be among the nearest, as nobody is their own neighbour.
    at_point = F.row_number().over(Window.partitionBy("near_x", "near_y").orderBy("infected_id"))
    known = written(known.withColumn("n", at_point).where(F.col("n") <= k + 1).drop("n"), "reported_people")
    width, found = first_width(known, k), []
    of_person = Window.partitionBy("id")
    while True:
        cell = lambda c: F.floor(F.col(c) / width)
        around = lambda c: F.explode(F.sequence(cell(c) - 1, cell(c) + 1))
        near = known.withColumn("cx", around("near_x")).withColumn("cy", around("near_y"))
        dx, dy = F.col("x") - F.col("near_x"), F.col("y") - F.col("near_y")
        pairs = (left.withColumn("cx", cell("x")).withColumn("cy", cell("y")).join(near, ["cx", "cy"]).where("id <> infected_id")
                 .select("id", "infected_id", (dx * dx + dy * dy).alias("square")))
        ranked = pairs.withColumn("rank", F.row_number().over(of_person.orderBy("square", "infected_id"))).where(F.col("rank") <= k)
        everywhere = width >= 100 * PLANE_SIDE
        settled = (F.count("*").over(of_person) == k) & (F.max("square").over(of_person) <= width * width)
        round_ = written(ranked.withColumn("settled", settled | F.lit(everywhere)).where("settled"), "nearest")
        found.append(round_.select("id", "rank", "infected_id", (F.sqrt(F.col("square").cast("double")) / 100).alias("distance")))
        if everywhere:
            return reduce(DataFrame.union, found)
        left = written(left.join(round_.where("rank = 1"), "id", "left_anti"), "people")
        width = 100 * PLANE_SIDE if left.isEmpty() else 2 * width


def adaptive_cells(people: DataFrame, limit: int = 100, levels: int = 12) -> DataFrame:
    """Square cells with at most ``limit`` people each, cut in four wherever there are more, down to a last level.

    People are counted once, in the smallest cells; larger cells add up these counts.
    """
    across = 1 << levels
    place = lambda c: F.least(F.floor(F.col(c) * across / PLANE_SIDE), F.lit(across - 1))
    smallest = people.groupBy(place("x").alias("x"), place("y").alias("y")).agg(F.count("*").alias("n"))
    within = smallest.select("x", "y", "n", F.explode(F.sequence(F.lit(0), F.lit(levels))).alias("level"))
    larger = lambda c: F.expr(f"shiftright({c}, {levels} - level)").cast("int").alias(f"cell_{c}")
    counts = written(within.groupBy("level", larger("x"), larger("y")).agg(F.sum("n").alias("people")), "cells")
    split = (F.col("people") > limit) & (F.col("level") < levels)
    half = lambda c: F.explode(F.array(F.col(f"cell_{c}") * 2, F.col(f"cell_{c}") * 2 + 1)).alias(f"cell_{c}")
    parts = counts.where(split).select((F.col("level") + 1).alias("level"), half("x"), "cell_y").select("level", "cell_x", half("y"))
    whole = people.sparkSession.createDataFrame([(0, 0, 0)], "level INT, cell_x INT, cell_y INT")
    cells = whole.union(parts).join(counts, ["level", "cell_x", "cell_y"], "left").fillna(0, ["people"])
    return cells.where(~split)


def nearest_infected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three reported people nearest to each person."""
    return nearest_reported(clean_people(load_people_lines(spark, tables_dir)).good, infected_keys(load_infected_lines(spark, tables_dir)))


def people_adaptive_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The plane in cells of at most 100 people."""
    return adaptive_cells(clean_people(load_people_lines(spark, tables_dir)).good)


# ---------------------------------------------------------------------------------
# Reference SQL (DuckDB) over the same tables

NEAREST_SQL = f"""
WITH {PERSONS_CTES},
c AS (SELECT id, reported, CAST(x * 100 AS BIGINT) AS x, CAST(y * 100 AS BIGINT) AS y FROM persons),
pairs AS (SELECT p.id, q.id AS infected_id, (p.x - q.x) * (p.x - q.x) + (p.y - q.y) * (p.y - q.y) AS square
          FROM c AS p JOIN c AS q ON q.reported AND p.id <> q.id)
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY square, infected_id) AS INTEGER) AS rank, infected_id,
       sqrt(CAST(square AS DOUBLE)) / 100 AS distance
FROM pairs QUALIFY rank <= 3
"""

ADAPTIVE_CELLS_SQL = f"""
WITH RECURSIVE people AS ({CLEAN_PEOPLE_SQL}),
cells(level, cell_x, cell_y, people) AS (
  SELECT 0, 0, 0, count(*) FROM people
  UNION ALL
  SELECT level + 1, 2 * cell_x + a, 2 * cell_y + b,
         (SELECT count(*) FROM people WHERE least(floor(x * (2 << level) / 10000), (2 << level) - 1) = 2 * cell_x + a
                                        AND least(floor(y * (2 << level) / 10000), (2 << level) - 1) = 2 * cell_y + b)
  FROM cells CROSS JOIN (VALUES (0), (1)) AS s(a) CROSS JOIN (VALUES (0), (1)) AS t(b) WHERE people > 100 AND level < 12)
SELECT CAST(level AS INTEGER) AS level, CAST(cell_x AS INTEGER) AS cell_x, CAST(cell_y AS INTEGER) AS cell_y, people
FROM cells WHERE people <= 100 OR level = 12
"""
