"""Profiles of the people and retail tables: where people are, who met whom, and who bought what.

People are the clean people of people_lines; a person is reported when a good report line
has its id. Facts are added up per key before any join, so repeated and hot keys cost one
row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablesynth.operators.membership import flag_membership
from tablesynth.operators.records import GOOD, classify_lines
from tablesynth.operators.validation import clean_people
from tablesynth.plans import sqlparts as sql
from tablesynth.plans.lines import infected_keys, load_infected_lines, load_people_lines
from tablesynth.plans.population import CLEAN_PEOPLE_SQL
from tablesynth.plans.retail import load_customers, load_purchases

# People lie on a square from 0 to this on both axes.
PLANE_SIDE = 10_000


def people_per_cell(people: DataFrame, reported: DataFrame, cell: int = 500) -> DataFrame:
    """People, reported people and their share per square cell, empty cells included.

    A border belongs to the higher cell, the plane's far border to the last one.
    """
    n = PLANE_SIDE // cell
    place = lambda c: F.least(F.floor(F.col(c) / F.lit(cell)), F.lit(n - 1)).cast("int")
    flagged = flag_membership(people.select("id", "x", "y"), reported, on="id", name="reported", member_key="id",
                              yes="yes", no="no")
    counts = (flagged.groupBy(place("x").alias("cell_x"), place("y").alias("cell_y"))
              .agg(F.count("*").alias("people"), F.count_if(F.col("reported") == "yes").alias("infected")))
    cells = people.sparkSession.range(n * n).select(F.floor(F.col("id") / n).cast("int").alias("cell_x"),
                                                    (F.col("id") % n).cast("int").alias("cell_y"))
    return (cells.join(counts, ["cell_x", "cell_y"], "left").fillna(0, ["people", "infected"])
            .withColumn("infected_share", F.when(F.col("people") > 0, F.col("infected") / F.col("people"))))


def contacts(people: DataFrame, reported: DataFrame, distance: int = 20) -> DataFrame:
    """Every reported person with every other person at most ``distance`` away.

    Cells are as wide as the distance, so a contact is in the person's own cell or in one
    of the eight around it. The reported people, the fewer, are copied to all nine; everyone
    else is sent to one. Distances are compared in whole hundredths, so the limit is exact.
    """
    width = distance * 100
    placed = people.select("id", *[(F.col(c) * 100).cast("bigint").alias(c) for c in ("x", "y")])
    cell = lambda c: F.floor(F.col(c) / F.lit(width))
    around = lambda c: F.explode(F.sequence(cell(c) - 1, cell(c) + 1))
    near = (placed.join(reported, "id", "left_semi")
            .select(F.col("id").alias("infected_id"), F.col("x").alias("ix"), F.col("y").alias("iy"), around("x").alias("cx"), "y")
            .select("infected_id", "ix", "iy", "cx", around("y").alias("cy")))
    others = placed.select(F.col("id").alias("contact_id"), "x", "y", cell("x").alias("cx"), cell("y").alias("cy"))
    dx, dy = F.col("x") - F.col("ix"), F.col("y") - F.col("iy")
    square = dx * dx + dy * dy
    return (near.join(others, ["cx", "cy"])
            .where((F.col("infected_id") != F.col("contact_id")) & (square <= width * width))
            .select("infected_id", "contact_id", (F.sqrt(square.cast("double")) / 100).alias("distance")))


def people_grid_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How evenly people, and the reported among them, spread over the plane."""
    return people_per_cell(clean_people(load_people_lines(spark, tables_dir)).good,
                           infected_keys(load_infected_lines(spark, tables_dir)))


def infected_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who was near a reported person."""
    return contacts(clean_people(load_people_lines(spark, tables_dir)).good,
                    infected_keys(load_infected_lines(spark, tables_dir)))


def infected_reports_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good report lines per day, and the persons whose first report is of that day."""
    lines = classify_lines(load_infected_lines(spark, tables_dir)).where(F.col("kind") == GOOD)
    days = lines.groupBy("key", F.to_date("reported_at").alias("day")).agg(F.count("*").alias("n"))
    first = F.min("day").over(Window.partitionBy("key"))
    return (days.withColumn("first", first).groupBy("day")
            .agg(F.sum("n").alias("reports"), F.count_if(F.col("day") == F.col("first")).alias("new_persons")))


def spending(purchases: DataFrame) -> DataFrame:
    """Per CustID, null included: purchases, their items and total, and the mean of known item counts."""
    return purchases.groupBy("CustID").agg(
        F.count("*").alias("purchases"), F.sum("TransNumItems").alias("items"),
        F.sum("TransTotal").alias("total"), F.avg("TransNumItems").alias("mean_items"))


def purchases_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers, purchases, items and amounts per country.

    A customer whose rows name no country, or several, has none; nor has a purchase of
    an unknown customer.
    """
    code = F.col("CountryCode")
    homes = (load_customers(spark, tables_dir).groupBy("ID")
             .agg(F.when(F.min(code) == F.max(code), F.min(code)).alias("CountryCode")))
    added = lambda c: F.coalesce(F.sum(c), F.lit(0))
    return (homes.join(spending(load_purchases(spark, tables_dir)), F.col("ID") == F.col("CustID"), "full")
            .groupBy("CountryCode")
            .agg(F.count("ID").alias("customers"), added("purchases").alias("purchases"), added("items").alias("items"),
                 added("total").cast("decimal(16,2)").alias("total")))


def customer_spend_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: purchases, total spend and mean items, zero for those who bought nothing."""
    ids = load_customers(spark, tables_dir).select("ID").distinct()
    bought = F.col("purchases").isNotNull()
    return (ids.join(spending(load_purchases(spark, tables_dir)), F.col("ID") == F.col("CustID"), "left")
            .select("ID", F.coalesce("purchases", F.lit(0)).alias("purchases"),
                    F.coalesce("total", F.lit(0)).cast("decimal(16,2)").alias("total_spend"),
                    F.when(bought, F.col("mean_items")).otherwise(0.0).alias("mean_items")))


# ---------------------------------------------------------------------------------
# Reference SQL (DuckDB) over the same tables

PERSONS_CTES = (f"{sql.lines_cte('i', 'infected_lines', 'reported_at')}, people AS ({CLEAN_PEOPLE_SQL}), "
                f"persons AS (SELECT id, x, y, id IN (SELECT key FROM i WHERE kind = 'good') AS reported FROM people)")

GRID_DENSITY_SQL = f"""
WITH {PERSONS_CTES}
SELECT CAST(a AS INTEGER) AS cell_x, CAST(b AS INTEGER) AS cell_y, count(id) AS people,
       count(id) FILTER (reported) AS infected,
       CASE WHEN count(id) > 0 THEN count(id) FILTER (reported) / count(id) END AS infected_share
FROM (SELECT unnest(range(20)) AS a) CROSS JOIN (SELECT unnest(range(20)) AS b)
LEFT JOIN persons ON a = least(floor(x / 500), 19) AND b = least(floor(y / 500), 19)
GROUP BY a, b
"""

CONTACTS_SQL = f"""
WITH {PERSONS_CTES},
c AS (SELECT id, reported, CAST(x * 100 AS BIGINT) AS x, CAST(y * 100 AS BIGINT) AS y FROM persons)
SELECT p.id AS infected_id, q.id AS contact_id,
       sqrt(CAST((p.x - q.x) * (p.x - q.x) + (p.y - q.y) * (p.y - q.y) AS DOUBLE)) / 100 AS distance
FROM c AS p JOIN c AS q
  ON p.reported AND p.id <> q.id AND (p.x - q.x) * (p.x - q.x) + (p.y - q.y) * (p.y - q.y) <= 4000000
"""

REPORTS_BY_DAY_SQL = f"""
WITH {sql.lines_cte('i', 'infected_lines', 'reported_at')},
g AS (SELECT key, CAST(reported_at AS DATE) AS day FROM i WHERE kind = 'good'),
f AS (SELECT key, min(day) AS day FROM g GROUP BY key)
SELECT day, count(*) AS reports, (SELECT count(*) FROM f WHERE f.day = g.day) AS new_persons FROM g GROUP BY day
"""

PURCHASES_PER_COUNTRY_SQL = """
WITH homes AS (SELECT ID, CASE WHEN count(DISTINCT CountryCode) = 1 THEN min(CountryCode) END AS country
               FROM customers GROUP BY ID),
rows AS (SELECT country, 1 AS customers, 0 AS purchases, 0 AS items, 0 AS total FROM homes
         UNION ALL
         SELECT country, 0, 1, TransNumItems, TransTotal FROM purchases LEFT JOIN homes ON ID = CustID)
SELECT country AS CountryCode, CAST(sum(customers) AS BIGINT) AS customers, CAST(sum(purchases) AS BIGINT) AS purchases,
       CAST(coalesce(sum(items), 0) AS BIGINT) AS items, CAST(coalesce(sum(total), 0) AS DECIMAL(16,2)) AS total
FROM rows GROUP BY country
"""

SPEND_PROFILE_SQL = """
SELECT ID, count(p.found) AS purchases, CAST(coalesce(sum(TransTotal), 0) AS DECIMAL(16,2)) AS total_spend,
       CASE WHEN count(p.found) = 0 THEN 0.0::DOUBLE ELSE avg(TransNumItems) END AS mean_items
FROM (SELECT DISTINCT ID FROM customers) LEFT JOIN (SELECT *, 1 AS found FROM purchases) AS p ON ID = CustID
GROUP BY ID
"""
