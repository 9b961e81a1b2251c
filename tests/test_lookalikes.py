"""Made-up customers and purchases keep what was learned from the given ones."""

from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from pyspark.sql import functions as F

from table_checks import duck, tables_dir
from tablesynth.plans import lookalikes
from tablesynth.plans.retail import CLEAN_CUSTOMERS_SQL, CLEAN_PURCHASES_SQL, read_customers, read_purchases
from tablesynth.sources.storage import shared_folder

CUSTOMERS = "ID bigint, Name string, Age int, CountryCode int, Salary decimal(10,2)"
PURCHASES = "TransID bigint, CustID bigint, TransTotal decimal(6,2), TransNumItems int, TransDesc string"
DOMAINS = {"Age": (18, 100), "CountryCode": (1, 500), "Salary": (100, 10_000_000), "TransTotal": (10, 2_000), "TransNumItems": (1, 15)}


def assert_alike(new, given, pair):
    """Tenths of each column's domain hold like numbers of rows, and the pair of columns is correlated alike."""
    assert len(new) == len(given)
    for column, domain in DOMAINS.items():
        if column in given:
            found, wanted = (np.histogram(t[column].astype(float), 10, domain)[0] for t in (new, given))
            assert (abs(found - wanted) <= 5 * np.sqrt(wanted * (1 - wanted / len(given))) + 1e-9).all(), column
    correlation = lambda t: np.corrcoef(t[pair[0]].astype(float), t[pair[1]].astype(float))[0, 1]
    assert abs(correlation(new) - correlation(given)) <= 5 / np.sqrt(len(given))


def purchases_each(customers, purchases):
    each = Counter(purchases["CustID"])
    return Counter(each[i] for i in customers["ID"])


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_files_are_like_the_clean_tables(spark, tables):
    folder = tables_dir(tables)
    con = duck(folder)
    buyers = con.sql(CLEAN_CUSTOMERS_SQL).df()
    sales = con.sql(f"SELECT * FROM ({CLEAN_PURCHASES_SQL}) WHERE CustID IN (SELECT ID FROM ({CLEAN_CUSTOMERS_SQL}))").df()
    rows = lookalikes.retail_lookalike_build(spark, folder).toPandas()
    new_sales = rows[rows["TransID"].notna()].rename(columns={"ID": "CustID"})
    new_buyers = rows.drop_duplicates("ID")
    assert sorted(new_buyers["ID"]) == list(range(1, len(buyers) + 1))
    assert sorted(new_sales["TransID"]) == list(range(1, len(sales) + 1))
    assert purchases_each(new_buyers, new_sales) == purchases_each(buyers, sales)
    assert_alike(new_buyers, buyers, ("Age", "Salary"))
    assert_alike(new_sales, sales, ("TransNumItems", "TransTotal"))


def test_unusable_rows_are_set_apart_and_texts_are_not_kept(spark, tmp_path):
    """Rows made up to break one rule each; texts are most of a table, and nothing is learned from them."""
    buyers = [(1, "x" * 12, 20, 1, 500), (1, "x" * 12, 20, 1, 500), (2, "x" * 12, 7, 1, 500), (3, "x" * 12, 20, 1, 500), (3, "x" * 12, 30, 1, 500)]
    sales = [(1, 1, "y" * 20), (1, 1, "y" * 20), (2, 2, "y" * 20), (2, 2, "y" * 20), (3, 3, "y" * 20), (4, 9, "y" * 20), (5, 1, "y" * 20), (5, 1, "z" * 20), (6, 3, "y" * 20), (6, 2, "y" * 20)]
    customers = spark.createDataFrame(buyers, "ID bigint, Name string, Age int, CountryCode int, Salary int").withColumn("Salary", F.col("Salary").cast("decimal(10,2)"))
    purchases = spark.createDataFrame(sales, "TransID bigint, CustID bigint, TransDesc string").selectExpr("TransID", "CustID", "cast(20 as decimal(6,2)) AS TransTotal", "3 AS TransNumItems", "TransDesc")
    folder = Path(shared_folder(spark), "tablesynth")
    before = set(folder.glob("*"))
    lookalikes.lookalike_job(customers, purchases, f"{tmp_path}/out", f"{tmp_path}/bad", 1)
    reasons = lambda table, key: sorted((r[key], r.reason) for r in spark.read.parquet(f"{tmp_path}/bad/{table}").collect())
    conflict, lost = "conflicting records for key", "customer in quarantine"
    assert reasons("customers", "ID") == [(2, "Age out of range"), (3, conflict), (3, conflict)]
    assert reasons("purchases", "TransID") == [(2, lost), (3, lost), (4, "unknown customer"), (5, conflict), (5, conflict), (6, conflict), (6, conflict)]
    assert read_purchases(spark, f"{tmp_path}/out/purchases").count() == read_customers(spark, f"{tmp_path}/out/customers").count() == 1
    kept = {c for path in set(folder.glob("*")) - before for c in spark.read.parquet(str(path)).columns}
    assert kept and not kept & {"Name", "TransDesc"}


def test_uneven_and_dependent_columns(spark):
    """One customer has a third of all purchases, salaries rise with age and are mostly low, and large purchases are dear."""
    pick = np.random.default_rng(5)
    ages = pick.integers(18, 101, 3000)
    buyers = spark.createDataFrame([(i * 7, "x" * 12, int(a), 3 if i % 3 else 480, None) for i, a in enumerate(ages)], CUSTOMERS)
    buyers = buyers.selectExpr("ID", "Name", "Age", "CountryCode", "cast(1000 + Age * Age * 9 + ID % 1000 as decimal(10,2)) AS Salary")
    sales = spark.range(6000).selectExpr("id AS TransID", "if(id % 3 = 0, 7, id * id % 900 * 7) AS CustID", "cast(10 + id % 15 * 130 + id % 7 as decimal(6,2)) AS TransTotal",
                                         "cast(id % 15 + 1 as int) AS TransNumItems", "repeat('y', 20) AS TransDesc")
    first = [t.toPandas() for t in lookalikes.lookalikes(buyers, sales, 1)]
    again = [t.toPandas() for t in lookalikes.lookalikes(buyers.repartition(3), sales.repartition(5), 1)]
    for one, other, key in zip(first, again, ("ID", "TransID")):
        assert one.sort_values(key).values.tolist() == other.sort_values(key).values.tolist()
    buyers, sales = buyers.toPandas(), sales.toPandas()
    assert_alike(first[0], buyers, ("Age", "Salary"))
    assert_alike(first[1], sales, ("TransNumItems", "TransTotal"))
    assert purchases_each(*first) == purchases_each(buyers, sales)


def test_few_rows(spark):
    buyers = spark.createDataFrame([(9, "x" * 10, 18, 1, None)], CUSTOMERS).selectExpr("ID", "Name", "Age", "CountryCode", "cast(10000000 as decimal(10,2)) AS Salary")
    none = spark.createDataFrame([], PURCHASES)
    new, sold = lookalikes.lookalikes(buyers, none, 3)
    assert [(r.ID, r.Age, r.CountryCode) for r in new.collect()] == [(1, 18, 1)] and sold.isEmpty()
    assert all(t.isEmpty() for t in lookalikes.lookalikes(buyers.limit(0), none, 3))


@pytest.mark.parametrize("n", [1, 2, 3, 10, 97, 5000])
def test_a_shuffle_is_one_to_one_and_can_be_undone(spark, n):
    shuffle = lookalikes.Shuffle.seeded(n, 42)
    rows = spark.range(n).withColumn("place", shuffle.place(F.col("id"))).withColumn("origin", shuffle.origin(F.col("place"))).collect()
    assert sorted(r.place for r in rows) == list(range(n)) and all(r.origin == r.id for r in rows)
