"""Laws that hold whatever the data: subsets, row counts, no orphans, partition independence."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from table_checks import tables_dir
from tablesynth.operators.foreign_keys import assign_foreign_key
from tablesynth.operators.membership import without_members
from tablesynth.operators.records import classify_lines
from tablesynth.operators.sampling import draw_rows
from tablesynth.plans import lines, retail
from tablesynth.plans.population import population_build_job, read_flagged
from tablesynth.sources.storage import new_output_folder

SF = tables_dir("sf0.01")


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_flags_do_not_depend_on_partitioning(spark):
    c = retail.load_customers(spark, SF)
    one = rows(retail.sample_flag(c.coalesce(1)))
    seven = rows(retail.sample_flag(c.repartition(7)))
    assert one == seven


def test_draws_do_not_depend_on_partitioning(spark):
    c = retail.load_customers(spark, SF)
    p = retail.load_purchases(spark, SF)
    a = rows(assign_foreign_key(p.coalesce(1), c.coalesce(1), "TransID", "ID", "CustID", 42))
    b = rows(assign_foreign_key(p.repartition(7), c.repartition(7), "TransID", "ID", "CustID", 42))
    assert a == b
    assert rows(draw_rows(c.coalesce(1), 300, 1)) == rows(draw_rows(c.repartition(7), 300, 1))


def test_assigned_keys_are_never_orphans(spark):
    c = retail.load_customers(spark, SF)
    out = retail.assign_foreign_key_query(spark, SF)
    assert out.count() == retail.load_purchases(spark, SF).count()
    assert without_members(out, c, on="CustID", member_key="ID").count() == 0
    repaired = retail.purchases_reassign_orphans(spark, SF)
    assert without_members(repaired, c, on="CustID", member_key="ID").count() == 0


def test_flag_keeps_rows_and_yes_equals_extract(spark):
    flagged = lines.people_infected_flag(spark, SF)
    good = lines.key_lines_query(spark, SF)
    assert flagged.count() == good.count()
    yes = flagged.where(F.col("value").endswith(",yes")).count()
    assert yes == lines.infected_people_extract(spark, SF).count()


def test_population_outputs_agree(spark):
    out = new_output_folder(spark, "population_law")
    report = population_build_job(spark, out, 5000, 0.02, 9)
    flagged = read_flagged(spark, out + "/flagged")
    people = spark.read.text(out + "/people")
    infected = spark.read.text(out + "/infected")
    yes_lines = flagged.where(F.col("infected") == "yes")
    assert report.people == 5000 == people.count()
    assert report.infected == report.infected_ids == infected.count() == yes_lines.count()
    body = F.expr("left(value, length(value) - 4)")
    flagged_lines = spark.read.text(out + "/flagged")
    assert rows(flagged_lines.where(F.col("value").endswith(",yes")).select(body.alias("value"))) == rows(infected)


def _python_key(text):
    line = text.strip()
    if line == "":
        return "blank", None
    head = line.split(",")[0]
    digits = head[1:] if head[:1] in "+-" else head
    if digits and all("0" <= ch <= "9" for ch in digits):
        value = int(head)
        if -(2**63) <= value < 2**63:
            return "good", value
    return "bad", None


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(
    st.text(alphabet=" \t\r 　,+-0123456789x_.", max_size=12),
    st.integers(min_value=-(2**64), max_value=2**64).map(lambda i: f"{i:07d},a")), min_size=1, max_size=60))
def test_line_keys_follow_python_rules(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i INT, value STRING")
    got = {r.i: (r.kind, r.key) for r in classify_lines(df).collect()}
    assert got == {i: _python_key(v) for i, v in enumerate(values)}
