"""Checks that generated outputs have the promised schemas, domains, distributions,
file dialects and relations.

``generator_checks`` builds the population outputs (people, infected, flagged) and
the retail outputs (customers, purchases) into one folder, reads the files back, and
returns one row per check: dataset, check, passed, observed and expected. Every
check is an aggregate over whole outputs; only the few aggregate values reach the
driver, where they are compared with their bounds.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesynth.operators.columns import ASCII_LETTERS
from tablesynth.operators.membership import without_members
from tablesynth.plans.lines import load_people_lines
from tablesynth.plans.population import population_build_job, read_flagged, read_people
from tablesynth.plans.retail import (
    CUSTOMERS_HEADER,
    PURCHASES_HEADER,
    load_customers,
    load_purchases,
    read_customers,
    read_purchases,
    retail_build_job,
)
from tablesynth.sources.files import read_written_lines
from tablesynth.sources.storage import new_output_folder, written

REPORT_DDL = "dataset STRING, check STRING, passed BOOLEAN, observed STRING, expected STRING"
PEOPLE_LINE = r"^[0-9]+,[0-9]+\.[0-9]{2},[0-9]+\.[0-9]{2},[0-9]+,(Male|Female)$"
SHORTEST = r"^-?[0-9]+\.([0-9]|[0-9][1-9])$"


class Report:
    def __init__(self):
        self.rows: list[tuple] = []

    def add(self, dataset: str, check: str, passed: bool, observed, expected) -> None:
        self.rows.append((dataset, check, bool(passed), str(observed), str(expected)))

    def counts_within(self, dataset: str, check: str, counts: dict, n: int, p, keys) -> None:
        """Every key's count within 5 binomial s.d. of n*p; p is one share or a share per key."""
        share = p if isinstance(p, dict) else dict.fromkeys(keys, p)
        worst = 0.0
        for k in keys:
            sd = math.sqrt(max(n * share[k] * (1 - share[k]), 0))
            dev = abs(counts.get(k, 0) - n * share[k])
            worst = max(worst, dev / sd if sd else (0.0 if dev == 0 else math.inf))
        unknown = sum(v for k, v in counts.items() if k not in share)
        self.add(dataset, check, worst <= 5 and unknown == 0, f"max deviation {worst:.2f} sd, {unknown} outside",
                 "<= 5 sd, 0 outside")


def _counts(df: DataFrame, col) -> dict:
    """Rows per value of ``col``; callers map values to a bounded set first."""
    return {r[0]: r[1] for r in df.groupBy(col).count().collect()}


def _groups_for(n: int, values: int, cap: int = 100) -> int:
    """How many groups to check a uniform draw in: at most ``cap``, with about 20 or
    more rows expected in each, so the normal bound on every group's count holds."""
    return max(1, min(values, cap, n // 20))


def uniform_ints(report: Report, dataset: str, check: str, values, lo: int, hi: int, n: int) -> None:
    """Check that integers ``values`` (a one-column DataFrame) are uniform on lo..hi.

    The k = hi - lo + 1 values fall into g contiguous groups, value v into group
    floor((v - lo) g / k); group j then holds ceil((j+1)k/g) - ceil(jk/g) values.
    """
    k = hi - lo + 1
    g = _groups_for(n, k)
    col = F.col(values.columns[0])
    group = F.when(col.between(lo, hi), F.floor((col - lo) * g / k)).otherwise(-1).cast("int")
    shares = {j: (-(-(j + 1) * k // g) - -(-j * k // g)) / k for j in range(g)}
    report.counts_within(dataset, f"{check} ({g} groups)", _counts(values.select(group.alias("g")), "g"), n, shares,
                         range(g))


def uniform_reals(report: Report, dataset: str, check: str, df: DataFrame, col: str, lo: float, hi: float,
                  n: int) -> None:
    """Check that reals in ``col`` are uniform on [lo, hi] over equal-width bins."""
    bins = _groups_for(n, 100)
    width = (hi - lo) / bins
    v = F.col(col).cast("double")
    b = F.when(v.between(lo, hi), F.least(F.floor((v - lo) / width), F.lit(bins - 1))).otherwise(-1).cast("int")
    report.counts_within(dataset, f"{check} ({bins} bins)", _counts(df.select(b.alias("b")), "b"), n, 1 / bins,
                         range(bins))


def _crlf_checks(report: Report, spark: SparkSession, name: str, folder: str, header: str) -> None:
    raw = read_written_lines(spark, folder)
    files = raw.select(F.input_file_name().alias("f")).distinct().count()
    stats = raw.agg(F.count_if(~F.col("value").endswith("\r")).alias("lf_only"),
                    F.count_if(F.col("value") == header + "\r").alias("headers")).first()
    report.add(name, "every line ends in CRLF", stats["lf_only"] == 0, stats["lf_only"], 0)
    report.add(name, "header in every file", stats["headers"] == files, stats["headers"], files)


def differing_rows(one: DataFrame, other: DataFrame) -> int:
    """How many rows either table has beyond those of the other, copies counted; both are shuffled once."""
    both = one.withColumn("__n", F.lit(1)).unionByName(other.withColumn("__n", F.lit(-1)))
    return both.groupBy(*one.columns).agg(F.abs(F.sum("__n")).alias("__n")).agg(F.sum("__n")).first()[0] or 0


def people_checks(report: Report, spark: SparkSession, out: str, n: int, p: float) -> None:
    raw = read_written_lines(spark, out + "/people")
    bad = raw.where(~F.col("value").rlike(PEOPLE_LINE)).count()
    report.add("people", "lines are id,x,y,age,gender with two-decimal x and y", bad == 0, bad, 0)
    people = written(read_people(spark, out + "/people"), "people")  # parsed once for all checks
    s = people.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("id").alias("ids"), F.min("id").alias("lo"),
                   F.max("id").alias("hi"),
                   F.count_if(~F.col("x").between(1, 10000) | ~F.col("y").between(1, 10000)).alias("xy"),
                   F.count_if(~F.col("age").between(13, 70)).alias("age"),
                   F.count_if(~F.col("gender").isin("Male", "Female")).alias("g")).first()
    report.add("people", "ids 1..n once each", (s["n"], s["ids"], s["lo"], s["hi"]) == (n, n, 1 if n else None,
               n if n else None), (s["n"], s["ids"], s["lo"], s["hi"]), (n, n, 1, n))
    report.add("people", "x and y in [1, 10000]", s["xy"] == 0, s["xy"], 0)
    report.add("people", "age in 13..70", s["age"] == 0, s["age"], 0)
    report.add("people", "gender Male or Female", s["g"] == 0, s["g"], 0)
    uniform_ints(report, "people", "age uniform", people.select("age"), 13, 70, n)
    gender = F.when(F.col("gender").isin("Male", "Female"), F.col("gender")).otherwise("other")
    report.counts_within("people", "gender uniform", _counts(people.select(gender.alias("g")), "g"), n, 0.5,
                         ["Male", "Female"])
    for col in ("x", "y"):
        uniform_reals(report, "people", f"{col} uniform", people, col, 1, 10000, n)
    if n >= 100_000:
        ends = people.where(F.col("age").isin(13, 70)).select("age").distinct().count()
        report.add("people", "ages 13 and 70 both occur", ends == 2, ends, 2)
    num = people.select(F.col("x").cast("double"), F.col("y").cast("double"), F.col("age").cast("double"),
                        (F.col("gender") == "Male").cast("double").alias("g"))
    cols = ["x", "y", "age", "g"]
    pairs = [F.corr(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    worst = max(abs(r or 0.0) for r in num.agg(*pairs).first()) if n > 1 else 0
    report.add("people", "columns uncorrelated", worst <= 5 / math.sqrt(max(n, 1)), f"{worst:.4f}",
               f"<= {5 / math.sqrt(max(n, 1)):.4f}")

    infected = read_people(spark, out + "/infected")
    k = infected.count()
    outside = without_members(infected, people, on="id").count()
    report.add("infected", "a subset of people", outside == 0, outside, 0)
    sd = math.sqrt(n * p * (1 - p))
    report.add("infected", "size within 5 sd of n*p", abs(k - n * p) <= 5 * sd + 1e-9, k, f"{n * p:.1f} +- {5 * sd:.1f}")
    flagged = read_flagged(spark, out + "/flagged")
    body = flagged.drop("infected")
    diff = differing_rows(body, people)
    report.add("flagged", "without its flag equals people", diff == 0, diff, 0)
    yes = flagged.where(F.col("infected") == "yes").drop("infected")
    diff = differing_rows(yes, infected)
    report.add("flagged", "yes rows equal the infected rows", diff == 0, diff, 0)


def retail_checks(report: Report, spark: SparkSession, out: str, n_c: int, n_p: int) -> None:
    _crlf_checks(report, spark, "customers", out + "/customers", CUSTOMERS_HEADER)
    _crlf_checks(report, spark, "purchases", out + "/purchases", PURCHASES_HEADER)
    c = read_customers(spark, out + "/customers")
    p = read_purchases(spark, out + "/purchases")
    s = c.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("ID").alias("ids"),
              F.count_if(~F.col("Name").rlike("^[a-zA-Z]{10,20}$")).alias("name"),
              F.count_if(~F.col("Age").between(18, 100)).alias("age"),
              F.count_if(~F.col("CountryCode").between(1, 500)).alias("cc"),
              F.count_if(~F.col("Salary").between(100, 10_000_000)).alias("sal")).first()
    report.add("customers", "IDs 1..n once each", (s["n"], s["ids"]) == (n_c, n_c), (s["n"], s["ids"]), (n_c, n_c))
    for key, what in (("name", "Name of 10 to 20 letters"), ("age", "Age in 18..100"),
                      ("cc", "CountryCode in 1..500"), ("sal", "Salary in [100, 10000000]")):
        report.add("customers", what, s[key] == 0, s[key], 0)
    salary_text = read_written_lines(spark, out + "/customers").select(
        F.regexp_replace(F.substring_index("value", ",", -1), "\r$", "").alias("s"))
    long_form = salary_text.where((F.col("s") != "Salary") & ~F.col("s").rlike(SHORTEST)).count()
    report.add("customers", "Salary in shortest form", long_form == 0, long_form, 0)
    uniform_ints(report, "customers", "Name length uniform", c.select(F.length("Name")), 10, 20, n_c)
    ch = F.explode(F.split("Name", ""))
    letters = c.select(ch.alias("ch")).select(
        F.when(F.ascii("ch").between(65, 90) | F.ascii("ch").between(97, 122), F.col("ch")).otherwise("other").alias("ch"))
    counts = _counts(letters, "ch")
    report.counts_within("customers", "Name letters uniform", counts, sum(counts.values()), 1 / 52,
                         list(ASCII_LETTERS))
    uniform_ints(report, "customers", "Age uniform", c.select("Age"), 18, 100, n_c)
    uniform_ints(report, "customers", "CountryCode uniform", c.select("CountryCode"), 1, 500, n_c)
    uniform_reals(report, "customers", "Salary uniform", c, "Salary", 100, 10_000_000, n_c)

    orphans = without_members(p, c, on="CustID", member_key="ID").count()
    report.add("purchases", "no orphan CustID", orphans == 0, orphans, 0)
    ids = p.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("TransID").alias("ids")).first()
    report.add("purchases", "TransIDs 1..n once each", (ids["n"], ids["ids"]) == (n_p, n_p), tuple(ids), (n_p, n_p))
    uniform_ints(report, "purchases", "TransNumItems uniform", p.select("TransNumItems"), 1, 15, n_p)
    uniform_ints(report, "purchases", "TransDesc length uniform", p.select(F.length("TransDesc")), 20, 50, n_p)
    if n_c:
        uniform_ints(report, "purchases", "CustID uniform over customers", p.select("CustID"), 1, n_c, n_p)


def generator_checks(spark: SparkSession, out: str, n_people: int, n_customers: int, n_purchases: int,
                     p: float = 0.02, seed: int = 42) -> DataFrame:
    """Build every generated output under ``out`` and check it; one row per check."""
    report = Report()
    population_build_job(spark, out + "/population", n_people, p, seed)
    people_checks(report, spark, out + "/population", n_people, p)
    retail_build_job(spark, out + "/retail", n_customers, n_purchases, seed)
    retail_checks(report, spark, out + "/retail", n_customers, n_purchases)
    return spark.createDataFrame(report.rows, REPORT_DDL)


def generator_parity_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checks of generated outputs sized like the people, customers and purchases tables."""
    n_people = load_people_lines(spark, tables_dir).count()
    n_c = load_customers(spark, tables_dir).count()
    n_p = load_purchases(spark, tables_dir).count()
    return generator_checks(spark, new_output_folder(spark, "generator_parity_suite"), n_people, n_c, n_p)
