"""Whether purchase totals depend on what was bought and who bought it."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesynth.operators.validation import clean_customers, clean_purchases
from tablesynth.plans.retail import load_customers, load_purchases

FIT_DDL = "purchases BIGINT, intercept DOUBLE, b_items DOUBLE, b_age DOUBLE, b_salary DOUBLE, r2 DOUBLE"


def solve(matrix: list[list[Fraction]], right: list[Fraction]) -> list[Fraction] | None:
    """The one solution of a small system of linear equations, or None."""
    rows = [[*row, value] for row, value in zip(matrix, right)]
    for k in range(len(rows)):
        pivot = next((i for i in range(k, len(rows)) if rows[i][k]), None)
        if pivot is None:
            return None
        rows[k], rows[pivot] = rows[pivot], rows[k]
        rows[k] = [x / rows[k][k] for x in rows[k]]
        for i, row in enumerate(rows):
            if i != k:
                rows[i] = [x - row[k] * y for x, y in zip(row, rows[k])]
    return [row[-1] for row in rows]


def fit_totals(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Least squares of TransTotal on item count, age and salary: one row.

    Spark adds up the products of all pairs of columns in whole cents; the driver gets
    these few sums and solves for the coefficients exactly. They are null when the rows do
    not determine one best fit; r2 also when the totals never vary. Rows with a null in
    one of the columns are left out.
    """
    whole = lambda c, unit: (F.col(c) * unit).cast("decimal(12,0)")
    columns = {"one": F.lit(1).cast("decimal(12,0)"), "items": whole("TransNumItems", 1), "age": whole("Age", 1),
               "salary": whole("Salary", 100), "total": whole("TransTotal", 100)}
    rows = purchases.join(customers, F.col("CustID") == F.col("ID")).select(*[v.alias(k) for k, v in columns.items()]).dropna()
    names = list(columns)
    sums = rows.agg(*[F.sum(F.col(a) * F.col(b)).alias(f"{a}_{b}") for i, a in enumerate(names) for b in names[i:]]).first()
    of = lambda a, b: Fraction(int(sums[f"{a}_{b}" if names.index(a) <= names.index(b) else f"{b}_{a}"] or 0))
    causes, n = names[:-1], of("one", "one")
    found = solve([[of(a, b) for b in causes] for a in causes], [of(a, "total") for a in causes])
    row = [int(n), None, None, None, None, None]
    if found:
        row[1:5] = [float(x / unit) for x, unit in zip(found, (100, 100, 100, 1))]
        errors = of("total", "total") - sum(b * of(a, "total") for a, b in zip(causes, found))
        spread = of("total", "total") - of("one", "total") ** 2 / n
        row[5] = float(1 - errors / spread) if spread else None
    return purchases.sparkSession.createDataFrame([tuple(row)], FIT_DDL)


def purchase_total_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fit over clean purchases of clean customers."""
    customers = load_customers(spark, tables_dir)
    return fit_totals(clean_purchases(load_purchases(spark, tables_dir), customers).good, clean_customers(customers).good)
