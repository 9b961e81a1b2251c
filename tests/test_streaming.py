"""Streaming jobs: results after stops and restarts equal the batch jobs over all rows."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from tablesynth.operators.records import PEOPLE_DDL
from tablesynth.operators.validation import clean_people, clean_purchases
from tablesynth.plans.lines import flag_people, infected_count
from tablesynth.sources.storage import new_output_folder
from tablesynth.streaming.jobs import (
    PEOPLE_LINES_DDL,
    REPORT_LINES_DDL,
    read_conflicts,
    read_quarantine,
    stream_clean_people,
    stream_clean_purchases,
    stream_distinct_count,
    stream_flag,
    stream_registry,
)
from tablesynth.streaming.changes import line_stream

T0 = dt.datetime(2026, 3, 1)


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def reports(spark, items):
    return spark.createDataFrame([(v, T0 + dt.timedelta(hours=h)) for v, h in items], REPORT_LINES_DDL)


# Made-up report lines: repeats, leading zeros, a late row, junk and a blank line.
BATCHES = [
    [("5,a", 3), ("5,a", 3), ("9,b", 1)],
    [("007,c", 5), ("junk", 5), ("", 6)],
    [("5,late", 0), ("12,z", 9), ("7,d", 2)],
]
PEOPLE = ["5,x", "7,y", " 007,w", "8,v", "bad", "9,u"]


def drop_files(spark, src, batches):
    for i, items in enumerate(batches):
        reports(spark, items).coalesce(1).write.mode("append").parquet(src)


def test_stream_flag_and_count_across_restarts(spark):
    base = new_output_folder(spark, "stream_flag_test")
    src, root, cp = base + "/src", base + "/out", base + "/cp"
    people = spark.createDataFrame([(v,) for v in PEOPLE], PEOPLE_LINES_DDL)
    drop_files(spark, src, BATCHES[:2])
    stream_flag(spark, people, line_stream(spark, src, REPORT_LINES_DDL), root, cp)
    drop_files(spark, src, BATCHES[2:])
    got = stream_flag(spark, people, line_stream(spark, src, REPORT_LINES_DDL), root, cp)
    everything = reports(spark, [x for b in BATCHES for x in b])
    assert rows(got) == rows(flag_people(people, everything).flagged)
    assert rows(read_quarantine(spark, root).select("value", F.col("batch") < 0)) == {("bad", True): 1, ("junk", False): 1}

    croot, ccp = base + "/count", base + "/count_cp"
    first = stream_distinct_count(spark, line_stream(spark, src, REPORT_LINES_DDL), croot, ccp)
    again = stream_distinct_count(spark, line_stream(spark, src, REPORT_LINES_DDL), croot, ccp)
    assert first.first()[0] == again.first()[0] == infected_count(everything).first()[0] == 4


def test_registry_merges_late_rows(spark):
    base = new_output_folder(spark, "registry_test")
    src = base + "/src"
    drop_files(spark, src, BATCHES[:1])
    stream_registry(spark, line_stream(spark, src, REPORT_LINES_DDL), base + "/out", base + "/cp")
    drop_files(spark, src, BATCHES[1:])
    got = stream_registry(spark, line_stream(spark, src, REPORT_LINES_DDL), base + "/out", base + "/cp")
    reg = {r.id: r for r in got.collect()}
    assert set(reg) == {5, 7, 9, 12}
    assert reg[5].reports == 3 and reg[5].first_reported_at == T0 and reg[5].last_reported_at == T0 + dt.timedelta(hours=3)
    assert reg[7].reports == 2


def test_a_batch_writes_what_it_changed_and_a_replay_replaces_it(spark):
    base = new_output_folder(spark, "changes_test")
    src, root = base + "/src", base + "/out"
    run = lambda cp: stream_registry(spark, line_stream(spark, src, REPORT_LINES_DDL), root, base + cp)
    drop_files(spark, src, BATCHES[:1])
    before = rows(run("/cp"))
    # Made up for the test: a file of blank lines, and one that names person 9 again.
    drop_files(spark, src, [[("", 9)], [("9,b", 7)]])
    after = run("/cp")
    written = spark.read.parquet(root + "/registry").groupBy("batch").agg(F.sort_array(F.collect_list("id"))).collect()
    assert {r[0]: r[1] for r in written} == {0: [5, 9], 2: [9]}
    assert {r.id: r.reports for r in after.collect()} == {5: 2, 9: 2} and len(before) == 2
    # Without its progress the stream runs all batches again, over the same folders.
    assert rows(run("/other_cp")) == rows(after)


def test_stream_people_conflict_appears_later(spark):
    base = new_output_folder(spark, "people_stream_test")
    src = base + "/src"
    # Made up for the test: people lines arriving in three files, with a malformed
    # line and an id whose second line conflicts with its first.
    chunks = [["1,10.00,20.00,30,Male", "2,10,20,30,female", "bad line"],
              ["001,10.00,20.00,30, MALE ", "3,1,1,99,Male"],
              ["2,11,20,30,Female", "4,5,5,20,Female"]]
    for c in chunks:
        spark.createDataFrame([(v,) for v in c], PEOPLE_LINES_DDL).coalesce(1).write.mode("append").parquet(src)
    got = stream_clean_people(spark, line_stream(spark, src, PEOPLE_LINES_DDL), base + "/out", base + "/cp")
    everything = spark.createDataFrame([(v,) for c in chunks for v in c], PEOPLE_LINES_DDL)
    assert rows(got) == rows(clean_people(everything).good)
    assert sorted(r.id for r in got.collect()) == [1, 4]
    conflicts = read_conflicts(spark, base + "/out", "id", PEOPLE_DDL).collect()
    assert {(r.value, r.batch) for r in conflicts} == {("2,10,20,30,female", 0), ("2,11,20,30,Female", 2)}
    assert {r.value for r in read_quarantine(spark, base + "/out").collect()} == {"bad line", "3,1,1,99,Male"}


def test_stream_purchases_match_batch(spark):
    base = new_output_folder(spark, "purchases_stream_test")
    src = base + "/src"
    schema = "TransID BIGINT, CustID BIGINT, TransTotal DECIMAL(6,2), TransNumItems INT, TransDesc STRING"
    desc = "abcdefghijklmnopqrstuvwxyz"
    # Made up for the test: purchases with an unknown and a null customer, a repeated
    # row and a TransID sent again with another total.
    chunks = [[(1, 7, "10.00", 1, desc), (2, 8, "11.00", 2, desc), (3, 999, "12.00", 3, desc)],
              [(1, 7, "10.00", 1, desc), (2, 8, "99.00", 2, desc), (4, None, "5.00", 1, desc)]]
    for c in chunks:
        (spark.createDataFrame(c, "TransID BIGINT, CustID BIGINT, TransTotal STRING, TransNumItems INT, TransDesc STRING")
         .select("TransID", "CustID", F.col("TransTotal").cast("decimal(6,2)"), "TransNumItems", "TransDesc")
         .coalesce(1).write.mode("append").parquet(src))
    customers = spark.createDataFrame([(7,), (8,)], "ID BIGINT")
    got = stream_clean_purchases(spark, line_stream(spark, src, schema), customers, base + "/out", base + "/cp")
    everything = spark.read.parquet(src)
    assert rows(got) == rows(clean_purchases(everything, customers).good)
    assert [r.TransID for r in got.collect()] == [1]


def test_stream_of_bad_lines_gives_an_empty_registry(spark):
    base = new_output_folder(spark, "bad_lines_test")
    # Made up for the test: no line has an id.
    spark.sql("SELECT 'unknown' AS value, TIMESTAMP_NTZ '2026-03-01 00:00:00' AS reported_at").write.parquet(base + "/in")
    got = stream_registry(spark, line_stream(spark, base + "/in", REPORT_LINES_DDL), base + "/out", base + "/cp")
    assert got.count() == 0 and "id" in got.columns
