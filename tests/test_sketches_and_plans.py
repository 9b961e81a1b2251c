"""Distinct-count sketches meet their bound and merge; plans stay distributed and JVM-side."""

from pyspark.sql import functions as F

from table_checks import tables_dir
from tablesynth.operators.columns import id_range
from tablesynth.operators.sketches import approx_distinct, combine_sketches, distinct_sketch
from tablesynth.plans import lines, population, retail

SF = tables_dir("sf0.01")


def test_estimate_within_two_percent(spark):
    df = id_range(spark, 300_000).select((F.col("id") % 123_457).alias("k"))
    est = approx_distinct(df, "k").first()[0]
    assert abs(est - 123_457) <= 0.02 * 123_457


def test_sketches_of_pieces_merge(spark):
    pieces = [id_range(spark, 100_000).where(F.col("id") % 3 == r).select((F.col("id") % 50_000).alias("k"))
              for r in range(3)]
    sketches = distinct_sketch(pieces[0], "k")
    for p in pieces[1:]:
        sketches = sketches.unionByName(distinct_sketch(p, "k"))
    est = combine_sketches(sketches).first()[0]
    assert abs(est - 50_000) <= 0.02 * 50_000


def test_estimate_is_zero_without_values(spark):
    df = spark.createDataFrame([(None,)], "k BIGINT")
    assert approx_distinct(df, "k").first()[0] == 0.0


def test_approx_queries_close_to_exact(spark):
    exact = lines.infected_count_report(spark, SF).first()[0]
    est = population.infected_distinct_approx(spark, SF).first()[0]
    assert abs(est - exact) <= 0.02 * exact
    p = retail.load_purchases(spark, SF)
    exact_c = p.select("CustID").where(F.col("CustID").isNotNull()).distinct().count()
    est_c = retail.purchase_customers_distinct_approx(spark, SF).first()[0]
    assert abs(est_c - exact_c) <= 0.02 * exact_c


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs_or_cartesian_products(spark):
    for job in (lines.people_infected_flag, lines.flag_reconcile, retail.assign_foreign_key_query,
                retail.draw_rows_query, retail.purchases_ingest, population.people_lines_ingest,
                retail.letters_column, retail.sampled_customer_purchases):
        plan = plan_text(job(spark, SF))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, (job.__name__, bad)


def test_sample_flag_is_one_stage(spark):
    plan = plan_text(retail.customers_sample_flag(spark, SF))
    assert "Exchange" not in plan


def test_scans_read_only_needed_columns(spark):
    df = retail.fk_fanout_profile(spark, SF)
    plan = plan_text(df)
    assert "ReadSchema: struct<ID:bigint>" in plan or "struct<ID:bigint>" in plan
    assert "TransDesc" not in plan


def test_reconcile_scans_each_file_once(spark):
    plan = plan_text(lines.flag_reconcile(spark, SF))
    assert plan.count("people_lines.parquet") == 1
    assert plan.count("infected_lines.parquet") == 1
