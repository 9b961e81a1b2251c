"""Exact samples, weighted and even draws, neighbours, cells and hourly counts on small made-up rows."""

import hashlib
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from table_checks import duck, tables_dir
from tablesynth.operators.foreign_keys import NoParentsError
from tablesynth.operators.numbering import number_rows, running_totals
from tablesynth.operators.sampling import exact_sample
from tablesynth.operators.weights import draw_by_weight, spread_evenly
from tablesynth.plans import distributions, sales, spatial
from tablesynth.plans.lines import load_people_lines
from tablesynth.plans.population import population_build_job
from tablesynth.sources.files import write_delimited
from tablesynth.streaming.hours import DELIVERIES_DDL, reports_by_hour, stream_reports_by_hour
from tablesynth.streaming.changes import line_stream


def test_rows_are_numbered_and_added_up_in_order(spark):
    """Half of the rows are equal, and some have no key."""
    values = [5] * 60 + [None] * 7 + list(range(50))
    rows = spark.createDataFrame([(v, 2) for v in values], "key INT, amount INT").repartition(5)
    in_order = sorted(values, key=lambda v: (v is not None, v or 0))
    assert [(r.number, r.key) for r in number_rows(rows, ["key"]).orderBy("number").collect()] == list(enumerate(in_order))
    assert [(r.number, r.before, r.key) for r in running_totals(rows, ["key"], "amount").orderBy("number").collect()] == [(i, 2 * i, v) for i, v in enumerate(in_order)]


@pytest.mark.parametrize("k", [0, 1, 37, 10**9])
def test_exact_sample_has_the_least_draws(spark, k):
    """With one row at a time as the limit for sorting, so that all ranges are cut to the end."""
    lines = load_people_lines(spark, tables_dir("sf0.001"))
    draw = lambda row: hashlib.md5(f"7:exact:people_lines.parquet:{row}".encode()).hexdigest()[:13]
    values = [r.value for r in lines.collect()]
    expected = Counter(values[row] for row in sorted(range(len(values)), key=draw)[:k])
    assert Counter(r.value for r in exact_sample(lines, k, 7).collect()) == Counter(r.value for r in exact_sample(lines, k, 7, few=1).collect()) == expected


def test_weighted_draws_follow_the_weights(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 3), ("b", 3), ("c", 0), ("d", -5), ("e", None), ("f", 993)], "name STRING, weight INT")
    found = Counter(r.name for r in draw_by_weight(rows, 20_000, F.col("weight"), 1).collect())
    assert sum(found.values()) == 20_000 and set(found) == {"a", "b", "f"}
    assert abs(found["b"] - 120) < 55 and abs(found["a"] - 20) < 23
    assert draw_by_weight(rows, 0, F.col("weight"), 1).count() == draw_by_weight(rows.where("weight = 0"), 9, F.col("weight"), 1).count() == 0


def test_parents_are_used_once_before_any_is_used_twice(spark):
    child = spark.createDataFrame([(i // 2, "x") for i in range(46)], "id INT, old STRING")
    parent = spark.createDataFrame([("p",), ("p",), ("q",), ("r",), (None,)], "key STRING")
    given = spread_evenly(child, parent, "id", "key", "old", 3)
    assert given.columns == ["id", "old"] and given.count() == 46
    assert sorted(Counter(r.old for r in given.distinct().collect()).values()) == [7, 8, 8]
    assert spread_evenly(child.limit(0), parent.limit(0), "id", "key", "old", 3).count() == 0
    with pytest.raises(NoParentsError):
        spread_evenly(child, parent.limit(0), "id", "key", "old", 3)


@pytest.mark.parametrize("correlation", [-1, -0.4, 0, 0.5, 1])
def test_age_and_salary_are_correlated_and_uniform(spark, correlation):
    rows = sales.correlated_customers(spark, 20_000, correlation, 5)
    found, age, salary = rows.select(F.corr("Age", "Salary"), F.avg("Age"), F.stddev("Salary")).first()
    assert abs(found - correlation) < 5 / 20_000**0.5 and abs(age - 59) < 1 and abs(salary / (9_999_900 / 12**0.5) - 1) < 0.03


def test_uniformity_equals_sql(spark):
    folder = tables_dir("sf0.01")
    found = distributions.amounts_distribution_test(spark, folder).withColumn("statistic", F.round("statistic", 9))
    assert set(map(tuple, found.collect())) == set(duck(folder).sql(distributions.UNIFORMITY_SQL).fetchall())


def test_uniformity_finds_a_gap_and_gives_nothing_without_values(spark):
    values = spark.range(1000).select(F.lit("x").alias("column_name"), (F.when(F.col("id") < 500, F.col("id")).otherwise(9000 + F.col("id"))).cast("decimal(10,2)").alias("value"))
    found = {r.column_name: r for r in distributions.uniformity(values.where("value >= 1"), {"x": (1, 10_000), "y": (1, 2)}).collect()}
    assert not found["x"].fits and found["x"].statistic == pytest.approx(0.45, abs=0.001)
    assert (found["y"]["values"], found["y"].statistic, found["y"].fits) == (0, None, None)


@pytest.mark.parametrize("k", [1, 3, 40])
def test_neighbours_of_crowds_and_of_people_far_away(spark, k):
    """Many people at one point, a dense row of others, and a few alone; with k = 40 there are too few reported."""
    places = [(i, 5000, 5000) for i in range(60)] + [(100 + i, 5000 + i % 7, 5001) for i in range(60)] + [(300, 1, 1), (301, 9999, 2), (302, 10000, 10000)]
    people = spark.createDataFrame([(i, Decimal(x), Decimal(y)) for i, x, y in places], "id LONG, x DECIMAL(7,2), y DECIMAL(7,2)")
    reported = [(i, x, y) for i, x, y in places if i % 4 == 0]
    expected = set()
    for i, x, y in places:
        near = sorted(((x - u) ** 2 + (y - v) ** 2, j) for j, u, v in reported if j != i)[:k]
        expected |= {(i, rank + 1, j) for rank, (_, j) in enumerate(near)}
    found = spatial.nearest_reported(people, spark.createDataFrame([(i,) for i, *_ in reported], "id LONG"), k)
    assert sorted(tuple(r)[:3] for r in found.collect()) == sorted(expected)


def test_cells_stop_at_the_last_level_and_cover_an_empty_plane(spark):
    people = spark.createDataFrame([(Decimal("10000"), Decimal("1"))] * 5, "x DECIMAL(7,2), y DECIMAL(7,2)")
    cells = {tuple(r) for r in spatial.adaptive_cells(people, limit=2, levels=2).collect()}
    assert cells == {(1, 0, 0, 0), (1, 0, 1, 0), (1, 1, 1, 0), (2, 2, 0, 0), (2, 2, 1, 0), (2, 3, 1, 0), (2, 3, 0, 5)}
    assert [tuple(r) for r in spatial.adaptive_cells(people.limit(0)).collect()] == [(0, 0, 0, 0)]


def test_delimited_lines_in_order(spark, tmp_path):
    write_delimited(spark.range(200).repartition(6), str(tmp_path / "out"), order_by=["id"])
    files = sorted((tmp_path / "out").glob("part-*"))
    assert "".join(f.read_text() for f in files).split() == [str(i) for i in range(200)]


def test_population_counts_are_those_of_the_files(spark, tmp_path):
    report = population_build_job(spark, str(tmp_path / "out"), 5000, 0.1, 3)
    lines = lambda name: spark.read.text(str(tmp_path / "out" / name))
    assert report == (lines("people").count(), lines("infected").count(), lines("flagged").where("value like '%,yes'").count())
    assert report.people == 5000 and lines("infected").subtract(lines("people")).isEmpty()


@pytest.mark.parametrize("files", [1, 4])
def test_late_reports_do_not_depend_on_batches(spark, tmp_path, files):
    """Made-up deliveries: the third has a line of the first hour, the fourth one of an hour that is still open."""
    start = datetime(2026, 3, 1)
    rows = [(1, "5,x", 0), (1, "6,x", 1), (1, "junk", 1), (2, "5,x", 30), (3, "7,x", 0), (3, "8,x", 31), (4, "9,x", 7), (4, "9,x", 5)]
    source = str(tmp_path / "in")
    for i in range(files):
        part = [(d, v, start + timedelta(hours=h, minutes=5)) for d, v, h in rows if (d - 1) * files // 4 == i]
        spark.createDataFrame(part, DELIVERIES_DDL).coalesce(1).write.mode("append").parquet(source)
    run = lambda: stream_reports_by_hour(spark, line_stream(spark, source, DELIVERIES_DDL), str(tmp_path / "out"), str(tmp_path / "progress"))
    expected = {(0, 1, 1), (1, 1, 0), (30, 1, 0), (31, 1, 0), (7, 1, 0), (5, 0, 1)}
    for _ in range(2):  # running again without new files changes nothing
        assert {((r.hour - start) // timedelta(hours=1), r.reports, r.late_reports) for r in run().collect()} == expected
    assert spark.read.parquet(str(tmp_path / "out" / "late")).count() == 2


def test_no_deliveries_give_no_hours(spark, tmp_path):
    assert reports_by_hour(spark, str(tmp_path)).count() == 0
