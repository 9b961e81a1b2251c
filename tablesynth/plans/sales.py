"""Sales by customer: classes by share of total sales, and customers drawn by salary or in turn."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesynth.functions.draws import TWO_POW_52, keyed_uniform, new_seed
from tablesynth.operators.numbering import running_totals
from tablesynth.operators.validation import (CUSTOMER_COLUMNS, PURCHASE_COLUMNS, check_customers, check_purchases,
                                             split_with_conflicts)
from tablesynth.operators.weights import draw_by_weight, spread_evenly
from tablesynth.plans import sqlparts as sql
from tablesynth.plans.profiles import spending
from tablesynth.plans.retail import (CLEAN_CUSTOMERS_SQL, CLEAN_PURCHASES_SQL, SEED, customers, load_customers,
                                     load_purchases, read_customers, write_customers)
from tablesynth.sources.files import refuse_input_target
from tablesynth.sources.storage import computed_once, new_output_folder


def abc_classes(customers: DataFrame, purchases: DataFrame, limits: tuple[int, int] = (80, 95)) -> DataFrame:
    """Each customer's place by falling total spend, what those before spent, and class A, B or C.

    A class ends where the customers before it reach its limit, in percent of all sales.
    Customers without purchases are in C. Purchases of other customers do not count.
    """
    money = "decimal(16,2)"
    spent = F.coalesce("total", F.lit(0)).cast(money)
    each = customers.select("ID").join(spending(purchases), F.col("ID") == F.col("CustID"), "left").select("ID", spent.alias("total_spend"), (-spent).alias("_order"))
    placed = running_totals(each, ["_order", "ID"], "total_spend", "spend_before", "position")
    total = placed.agg(F.sum("total_spend")).first()[0] or 0
    reached = lambda percent: F.col("spend_before") * 100 >= F.lit(total * percent)
    letter = F.when((F.col("total_spend") == 0) | reached(limits[1]), "C").when(reached(limits[0]), "B").otherwise("A")
    return placed.select("ID", "total_spend", (F.col("position") + 1).alias("position"), F.col("spend_before").cast(money).alias("spend_before"), letter.alias("class"))


def abc_job(customers: DataFrame, purchases: DataFrame, out: str, quarantine_out: str) -> None:
    """Write the class table, and the rows of both exports that cannot be used, replacing an earlier run."""
    for target in (out, quarantine_out):
        refuse_input_target(target, customers, purchases)
    with computed_once(check_customers(customers)) as checked, computed_once(check_purchases(purchases, customers)) as sold:
        buyers, sales = split_with_conflicts(checked, "ID", CUSTOMER_COLUMNS), split_with_conflicts(sold, "TransID", PURCHASE_COLUMNS)
        abc_classes(buyers.good, sales.good).write.mode("overwrite").parquet(out)
        buyers.quarantine.write.mode("overwrite").parquet(f"{quarantine_out}/customers")
        sales.quarantine.write.mode("overwrite").parquet(f"{quarantine_out}/purchases")


def customer_abc_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From both raw exports to the written table of customer classes, read back."""
    out = new_output_folder(spark, "customer_abc_classes")
    abc_job(load_customers(spark, tables_dir), load_purchases(spark, tables_dir), out + "/classes", out + "/quarantine")
    return spark.read.parquet(out + "/classes")


def customers_drawn_by_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A customers row for each purchases row, drawn with a chance in proportion to Salary."""
    n = load_purchases(spark, tables_dir).count()
    return draw_by_weight(load_customers(spark, tables_dir), n, F.col("Salary") * 100, SEED)


def purchases_spread_evenly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases given random customers so that each has one before any has two."""
    return spread_evenly(load_purchases(spark, tables_dir), load_customers(spark, tables_dir), "TransID", "ID", "CustID", SEED)


# ---------------------------------------------------------------------------------
# Customers whose age and salary depend on each other


def _mixed_rank(first: Column | np.ndarray, second: Column | np.ndarray, share: float, when) -> Column | np.ndarray:
    """The rank, uniform on 0..1, of (1 - share) * first + share * second for two uniform draws.

    The sum's density is a trapezoid, whose distribution function has three simple pieces.
    """
    least, most = min(share, 1 - share), max(share, 1 - share)
    mix = (1 - share) * first + share * second
    if not least:
        return mix
    edge = 2 * least * most
    return when(mix < least, mix * mix / edge, when(mix > most, 1 - (1 - mix) * (1 - mix) / edge, (mix - least / 2) / most))


def share_for(correlation: float, steps: int = 400) -> float:
    """How much of the second draw gives the rank this correlation, from 0 to 1, with the first."""
    points = (np.arange(steps) + 0.5) / steps
    first, second = np.meshgrid(points, points)
    low, high = 0.0, 1.0
    for _ in range(40):
        share = (low + high) / 2
        found = np.corrcoef(first.ravel(), _mixed_rank(first, second, share, np.where).ravel())[0, 1]
        low, high = (share, high) if found > correlation else (low, share)
    return low if correlation else 1.0


def correlated_customers(spark: SparkSession, n: int, correlation: float = 0.5, seed: int | None = None) -> DataFrame:
    """``customers`` whose Age and Salary have the given linear correlation, from -1 to 1.

    Both keep their own distributions. Age comes from a uniform draw; Salary from the rank of a
    mixture of that draw and another, which is uniform again.
    """
    if not -1 <= correlation <= 1:
        raise ValueError(f"no such correlation: {correlation}")
    seed = new_seed() if seed is None else seed
    age, other = (keyed_uniform(seed, f"customers.{tag}", F.col("ID")) for tag in ("Age", "Salary"))
    choose = lambda condition, yes, no: F.when(condition, yes).otherwise(no)
    rank = _mixed_rank(age if correlation >= 0 else 1 - age, other, share_for(abs(correlation)), choose)
    cents = F.lit(10_000) + F.floor(rank * F.lit(999_990_000.0) + F.lit(0.5))
    plain = customers(spark, n, seed)
    return plain.withColumn("Age", (F.lit(18) + F.floor(age * 83)).cast("int")).withColumn("Salary", (cents.cast("decimal(20,0)") / 100).cast("decimal(10,2)"))


def customers_correlated_generate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As many customers as the table has rows, the older ones richer on the whole; written as CSV and read back."""
    out = new_output_folder(spark, "customers_correlated_generate")
    write_customers(correlated_customers(spark, load_customers(spark, tables_dir).count(), 0.5, SEED), out)
    return read_customers(spark, out)


# ---------------------------------------------------------------------------------
# Reference SQL (DuckDB) over the same tables

ABC_CLASSES_SQL = f"""
WITH buyers AS ({CLEAN_CUSTOMERS_SQL}), sales AS ({CLEAN_PURCHASES_SQL}),
each AS (SELECT ID, CAST(coalesce(sum(TransTotal), 0) AS DECIMAL(16,2)) AS total_spend
         FROM (SELECT ID FROM buyers) LEFT JOIN sales ON ID = CustID GROUP BY ID),
placed AS (SELECT *, row_number() OVER o AS position, CAST(sum(total_spend) OVER (o ROWS UNBOUNDED PRECEDING) - total_spend AS DECIMAL(16,2)) AS spend_before
           FROM each WINDOW o AS (ORDER BY total_spend DESC, ID))
SELECT *, CASE WHEN total_spend = 0 OR spend_before * 100 >= 95 * (SELECT sum(total_spend) FROM each) THEN 'C'
               WHEN spend_before * 100 >= 80 * (SELECT sum(total_spend) FROM each) THEN 'B' ELSE 'A' END AS class
FROM placed
"""

_CONTENT = sql.content(*CUSTOMER_COLUMNS)
SALARY_DRAWS_SQL = f"""
WITH laid AS (SELECT *, CAST(Salary * 100 AS HUGEINT) AS weight,
                     sum(CAST(Salary * 100 AS HUGEINT)) OVER (ORDER BY {sql.h(SEED, 'bucket', _CONTENT)}, ID, Name, rowid ROWS UNBOUNDED PRECEDING) AS until
              FROM (SELECT *, row_number() OVER () AS rowid FROM customers) WHERE Salary > 0),
draws AS (SELECT draw_id, CAST({sql.h(SEED, 'weighted', 'draw_id')} AS HUGEINT) * (SELECT sum(weight) FROM laid)::HUGEINT // {TWO_POW_52} AS point
          FROM (SELECT unnest(range(1, (SELECT count(*) FROM purchases) + 1)) AS draw_id))
SELECT draw_id, ID, Name, Age, CountryCode, Salary FROM draws ASOF JOIN laid ON point < until
"""

SPREAD_PURCHASES_SQL = f"""
WITH givers AS (SELECT ID, row_number() OVER (ORDER BY {sql.h(SEED, 'spread._parent', 'ID')}, ID) - 1 AS turn FROM (SELECT DISTINCT ID FROM customers)),
takers AS (SELECT TransID, row_number() OVER (ORDER BY {sql.h(SEED, 'spread._child', 'TransID')}, TransID) - 1 AS turn FROM (SELECT DISTINCT TransID FROM purchases))
SELECT TransID, ID AS CustID, TransTotal, TransNumItems, TransDesc
FROM purchases JOIN takers USING (TransID) JOIN givers ON givers.turn = takers.turn % (SELECT count(*) FROM givers)
"""
