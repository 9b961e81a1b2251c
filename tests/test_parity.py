"""The output checks pass on freshly generated outputs and catch outputs that break them."""

from pyspark.sql import functions as F

from table_checks import tables_dir
from tablesynth.plans import parity
from tablesynth.sources.storage import new_output_folder


def test_every_check_passes_on_generated_outputs(spark):
    report = parity.generator_parity_suite(spark, tables_dir("sf0.001")).collect()
    assert len(report) >= 30
    failed = [(r.dataset, r.check, r.observed) for r in report if not r.passed]
    assert not failed


def test_small_sizes_still_check(spark):
    out = new_output_folder(spark, "parity-small")
    report = parity.generator_checks(spark, out, n_people=40, n_customers=3, n_purchases=25).collect()
    assert all(r.passed for r in report), [r for r in report if not r.passed]


def test_skewed_values_fail_the_uniform_check(spark):
    report = parity.Report()
    skewed = spark.range(2000).select(F.when(F.col("id") < 1000, 1).otherwise(F.col("id") % 10 + 1).alias("v"))
    parity.uniform_ints(report, "t", "v uniform", skewed, 1, 10, 2000)
    even = spark.range(2000).select((F.col("id") % 10 + 1).alias("v"))
    parity.uniform_ints(report, "t", "v uniform", even, 1, 10, 2000)
    assert [r[2] for r in report.rows] == [False, True]


def test_values_outside_the_range_fail(spark):
    report = parity.Report()
    values = spark.range(1000).select((F.col("id") % 10 + 1).alias("v")).union(
        spark.createDataFrame([(11,)], "v BIGINT"))
    parity.uniform_ints(report, "t", "v uniform", values, 1, 10, 1000)
    assert report.rows[0][2] is False
    assert "1 outside" in report.rows[0][3]


def test_differing_rows_are_counted_with_copies_in_one_shuffle(spark):
    rows = lambda *ids: spark.createDataFrame([(i, None) for i in ids], "id int, x string")
    one, other = rows(1, 1, 1, 2, None), rows(1, 2, 2, 3, None)
    assert parity.differing_rows(one, other) == one.exceptAll(other).count() + other.exceptAll(one).count() == 4
    assert parity.differing_rows(one, one) == parity.differing_rows(rows(), rows()) == 0
