"""Whether amounts follow the uniform distributions that their generators promise."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesynth.operators.numbering import running_totals
from tablesynth.operators.validation import clean_customers, clean_people, clean_purchases
from tablesynth.plans.lines import load_people_lines
from tablesynth.plans.population import CLEAN_PEOPLE_SQL
from tablesynth.plans.retail import CLEAN_CUSTOMERS_SQL, CLEAN_PURCHASES_SQL, load_customers, load_purchases

#: Ends of the uniform distributions that are rounded to 0.01.
PROMISED = {"x": (1, 10_000), "y": (1, 10_000), "Salary": (100, 10_000_000), "TransTotal": (10, 2_000)}
#: The greatest statistic times the root of the number of values, at the 1% level.
LIMIT = 1.63


def uniformity(values: DataFrame, promised: dict[str, tuple[int, int]]) -> DataFrame:
    """A Kolmogorov-Smirnov test per column_name, over rows of column_name and value.

    The statistic is the greatest difference between the actual and the promised share of values
    up to any amount. Between two values the actual share stands still while the promised one
    rises, so only amounts that occur and those 0.01 below matter. Equal values are counted
    first; then their counts are added up in order, a range of values in each task.
    """
    counts = values.where("value is not null").groupBy("column_name", "value").agg(F.count("*").alias("n"))
    added = running_totals(counts, ["column_name", "value"], "n", "before").drop("number")
    ends = F.create_map(*[F.lit(x) for name, (lo, hi) in promised.items() for x in (name, F.struct(F.lit(float(lo)).alias("lo"), F.lit(float(hi)).alias("hi")))])
    spark = values.sparkSession
    names = spark.createDataFrame([(name,) for name in promised], "column_name STRING")
    sizes = added.groupBy("column_name").agg(F.min("before").alias("first"), F.sum("n").alias("values"))
    at, lo, hi = F.col("value").cast("double"), F.col("ends.lo"), F.col("ends.hi")
    up_to = F.when(at >= hi, 1.0).otherwise((at + 0.005 - lo) / (hi - lo))
    share = lambda count: count / F.col("values")
    here = F.abs(share(F.col("before") - F.col("first") + F.col("n")) - up_to)
    below = F.when(at > lo, F.abs(share(F.col("before") - F.col("first")) - (at - 0.005 - lo) / (hi - lo)))
    # One row per column to test, so a broadcast of these sizes is small.
    worst = (added.join(F.broadcast(sizes), "column_name").withColumn("ends", ends[F.col("column_name")])
             .groupBy("column_name").agg(F.max(F.greatest(here, below)).alias("statistic"), F.first("values").alias("values")))
    return (names.join(worst, "column_name", "left")
            .select("column_name", F.coalesce("values", F.lit(0)).alias("values"), "statistic", (F.col("statistic") * F.sqrt("values") <= LIMIT).alias("fits")))


def amounts_distribution_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test people's positions, salaries and purchase totals of the clean tables."""
    buyers = load_customers(spark, tables_dir)
    tables = {("x", "y"): clean_people(load_people_lines(spark, tables_dir)).good, ("Salary",): clean_customers(buyers).good,
              ("TransTotal",): clean_purchases(load_purchases(spark, tables_dir), buyers).good}
    named = [df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("decimal(10,2)").alias("value")) for c in columns]))) for columns, df in tables.items()]
    return uniformity(reduce(DataFrame.union, named), PROMISED)


# ---------------------------------------------------------------------------------
# Reference SQL (DuckDB) over the same tables

_ENDS = ", ".join(f"('{name}', {lo}, {hi})" for name, (lo, hi) in PROMISED.items())
UNIFORMITY_SQL = f"""
WITH people AS ({CLEAN_PEOPLE_SQL}), buyers AS ({CLEAN_CUSTOMERS_SQL}), sales AS ({CLEAN_PURCHASES_SQL}),
ends(column_name, lo, hi) AS (VALUES {_ENDS}),
v AS (SELECT 'x' AS column_name, x AS value FROM people UNION ALL SELECT 'y', y FROM people
      UNION ALL SELECT 'Salary', Salary FROM buyers UNION ALL SELECT 'TransTotal', TransTotal FROM sales),
shares AS (SELECT column_name, CAST(value AS DOUBLE) AS value, count(*) OVER (PARTITION BY column_name ORDER BY value) / count(*) OVER (PARTITION BY column_name) AS upto,
                  (count(*) OVER (PARTITION BY column_name ORDER BY value) - count(*) OVER (PARTITION BY column_name, value)) / count(*) OVER (PARTITION BY column_name) AS below FROM v),
apart AS (SELECT column_name, greatest(abs(upto - CASE WHEN value >= hi THEN 1 ELSE (value + 0.005 - lo) / (hi - lo) END),
                                       CASE WHEN value > lo THEN abs(below - (value - 0.005 - lo) / (hi - lo)) ELSE 0 END) AS d
          FROM shares JOIN ends USING (column_name))
SELECT column_name, count(d) AS values, round(max(d), 9) AS statistic, max(d) * sqrt(count(d)) <= {LIMIT} AS fits
FROM ends LEFT JOIN apart USING (column_name) GROUP BY column_name
"""
