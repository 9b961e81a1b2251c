"""Hand-worked edge cases of the operators, on small tables built in the tests."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from tablesynth.functions.text import parse_int64
from tablesynth.operators.columns import id_range, with_letters, with_uniform_decimal, with_uniform_int
from tablesynth.operators.foreign_keys import NoParentsError, assign_foreign_key, reassign_orphans
from tablesynth.operators.membership import count_distinct_keys, flag_membership
from tablesynth.operators.records import key_lines, parse_people, render_records
from tablesynth.operators.sampling import bernoulli_sample, draw_rows
from tablesynth.operators.validation import merge_records
from tablesynth.plans.lines import flag_people, sample_lines
from tablesynth.plans.population import read_people
from tablesynth.sources.files import (
    TargetIsInputError,
    read_csv,
    read_csv_records,
    read_lines,
    write_csv,
    write_delimited,
    write_lines,
)
from tablesynth.sources.storage import new_output_folder


def keys_df(spark, keys, name="k"):
    return spark.createDataFrame([(k,) for k in keys], f"{name} BIGINT")


def lines_df(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value STRING")


def part_bytes(folder):
    return b"".join(open(f, "rb").read() for f in sorted(glob.glob(os.path.join(folder, "part-*"))))


@pytest.mark.parametrize("n", [0, -5])
def test_id_range_empty(spark, n):
    assert id_range(spark, n).count() == 0


def test_id_range_dense(spark):
    rows = id_range(spark, 1000, "id").agg(F.sum("id"), F.max("id"), F.count("id")).first()
    assert tuple(rows) == (500500, 1000, 1000)


def test_uniform_int_fixed_bounds(spark):
    df = with_uniform_int(id_range(spark, 200), "v", 7, 7, "id", 1)
    assert {r.v for r in df.collect()} == {7}


def test_uniform_decimal_fixed_bounds(spark):
    df = with_uniform_decimal(id_range(spark, 100), "v", 10, 10, "id", 1)
    assert {str(r.v) for r in df.collect()} == {"10.00"}


def test_letters_zero_length(spark):
    df = with_letters(id_range(spark, 10), "s", 0, 0, "id", 3)
    assert {r.s for r in df.collect()} == {""}


def test_letters_fixed_length_and_alphabet(spark):
    rows = with_letters(id_range(spark, 300), "s", 12, 12, "id", 3).collect()
    assert all(len(r.s) == 12 and r.s.isascii() and r.s.isalpha() for r in rows)


@pytest.mark.parametrize("p,expected", [(-1, 0), (0, 0), (1, 500), (2, 500)])
def test_sample_probability_bounds(spark, p, expected):
    assert bernoulli_sample(id_range(spark, 500), p, "id", 9).count() == expected


def test_mark_join_repeated_keys(spark):
    left = keys_df(spark, [1, 2, 2, 3])
    right = keys_df(spark, [2, 2, 8, 9])
    out = flag_membership(left, right, on="k", name="f").orderBy("k").collect()
    assert [r.f for r in out] == ["no", "yes", "yes", "no"]
    assert count_distinct_keys(right, "k").first()[0] == 3


def test_mark_join_empty_right(spark):
    left = keys_df(spark, [1, 2, 3])
    right = keys_df(spark, [])
    assert {r.f for r in flag_membership(left, right, on="k", name="f").collect()} == {"no"}
    assert count_distinct_keys(right, "k").first()[0] == 0


def test_mark_join_null_keys(spark):
    left = keys_df(spark, [None, 1])
    right = keys_df(spark, [None, 1])
    out = {r.k: r.f for r in flag_membership(left, right, on="k", name="f").collect()}
    assert out == {None: "no", 1: "yes"}


def test_flag_strips_and_matches_leading_zeros(spark):
    people = lines_df(spark, ["\t007,a,b "])
    reports = lines_df(spark, ["7,zzz"])
    assert [r.value for r in flag_people(people, reports).flagged.collect()] == ["007,a,b,yes"]


def test_bad_and_blank_lines(spark):
    # Made up for the test: blank, header-like and deliberately malformed key lines.
    split = key_lines(lines_df(spark, ["", "  ", "ID,x", "1.0,x", "1_000,x", "+5,x",
                                       "99999999999999999999,x", " 12 ,y"]))
    assert sorted(r.key for r in split.good.collect()) == [5]
    assert sorted(r.value for r in split.quarantine.collect()) == sorted(
        ["ID,x", "1.0,x", "1_000,x", "99999999999999999999,x", " 12 ,y"])


def test_unicode_white_space_is_stripped(spark):
    # Made-up lines with no-break, ideographic and tab white space around them.
    split = key_lines(lines_df(spark, ["　 42,x\t", " 7\r"]))
    assert sorted((r.key, r.line) for r in split.good.collect()) == [(7, "7"), (42, "42,x")]


def test_render_doubles_like_python(spark):
    df = spark.createDataFrame([(2.675,), (0.125,), (1234.5,)], "v DOUBLE")
    out = [r.value for r in render_records(df, decimals=("v",)).collect()]
    assert out == [f"{v:.2f}" for v in (2.675, 0.125, 1234.5)] == ["2.67", "0.12", "1234.50"]


def test_render_nulls_keep_field_positions(spark):
    df = spark.createDataFrame([(1, None, 3)], "a INT, b STRING, c INT")
    assert render_records(df).first().value == "1,,3"


def test_people_parsing_domains_not_checked(spark):
    # Made up for the test: people lines with out-of-domain, empty and malformed fields.
    split = parse_people(lines_df(spark, ["1,1.5,0250.50,999,F", "2,,,,", "3,1,2,41.5,Male",
                                          "4,1,2,3,Male,extra", "5,123456.00,1,1,M"]))
    good = {r.id: r for r in split.good.collect()}
    assert set(good) == {1, 2}
    assert str(good[1].y) == "250.50" and good[1].age == 999 and good[1].gender == "F"
    assert good[2].x is None and good[2].gender is None
    assert split.quarantine.count() == 3


def test_csv_reader_drops_first_line_as_header(spark):
    folder = new_output_folder(spark, "csv_no_header")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.csv"), "w") as f:
        f.write("1,a\r\n2,b\r\n3,c\r\n")
    assert read_csv(spark, folder, "ID BIGINT, Name STRING").count() == 2


def test_csv_line_breaks_in_quotes_need_multi_line(spark):
    folder = new_output_folder(spark, "csv_multi_line")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.csv"), "w", newline="") as f:
        f.write('ID,Name\r\n1,"two\r\nlines"\r\n2,"x,y"\r\n')
    rows = read_csv(spark, folder, "ID BIGINT, Name STRING", multi_line=True).orderBy("ID").collect()
    # Spark's parser writes a line break inside quotes as LF, whatever its bytes were.
    assert [(r.ID, r.Name) for r in rows] == [(1, "two\nlines"), (2, "x,y")]


def test_csv_reads_split_large_files(spark):
    folder = new_output_folder(spark, "csv_split")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.csv"), "w", newline="") as f:
        f.write("ID,Name\r\n" + "".join(f'{i},"n,{i}"\r\n' for i in range(1, 20001)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        df = read_csv(spark, folder, "ID BIGINT, Name STRING")
        assert df.rdd.getNumPartitions() > 1
        got = df.agg(F.count("*").alias("n"), F.sum("ID").alias("s"),
                     F.count_if(F.col("Name") != F.concat(F.lit("n,"), F.col("ID").cast("string"))).alias("bad"))
        assert tuple(got.first()) == (20000, 20000 * 20001 // 2, 0)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_csv_writer_dialect_bytes(spark):
    folder = new_output_folder(spark, "csv_dialect")
    df = spark.createDataFrame([(1, 'b"c', "12.00"), (2, "x,y", "12.50"), (3, " sp ", "12.05"),
                                (4, None, None)],
                               "ID BIGINT, Name STRING, Salary STRING").select(
        "ID", "Name", F.col("Salary").cast("decimal(10,2)").alias("Salary"))
    write_csv(df.coalesce(1), folder, shortest=("Salary",))
    assert part_bytes(folder) == (b'ID,Name,Salary\r\n1,"b""c",12.0\r\n2,"x,y",12.5\r\n'
                                  b"3, sp ,12.05\r\n4,,\r\n")


def test_csv_writer_empty_table_writes_header(spark):
    folder = new_output_folder(spark, "csv_empty")
    write_csv(spark.createDataFrame([], "ID BIGINT, Name STRING"), folder)
    assert part_bytes(folder) == b"ID,Name\r\n"


def test_lines_round_trip_bytes(spark):
    folder = new_output_folder(spark, "lines_bytes")
    values = ["a", "", " b\t", "c\r"]
    write_lines(lines_df(spark, values).coalesce(1), folder)
    assert part_bytes(folder) == "".join(v + "\n" for v in values).encode()
    assert sorted(r.value for r in read_lines(spark, folder).collect()) == sorted(["a", "", " b\t", "c"])


def test_delimited_writer_two_decimals(spark):
    folder = new_output_folder(spark, "delimited")
    df = spark.createDataFrame([(1, "1", "250.5", 13, "Male")], "id BIGINT, x STRING, y STRING, age INT, g STRING")
    df = df.select("id", F.col("x").cast("decimal(7,2)"), F.col("y").cast("decimal(7,2)"), "age", "g")
    write_delimited(df.coalesce(1), folder, decimals=("x", "y"))
    assert part_bytes(folder) == b"1,1.00,250.50,13,Male\n"


def test_writer_refuses_its_own_input(spark):
    folder = new_output_folder(spark, "self_target")
    write_lines(lines_df(spark, ["keep me"]), folder)
    df = read_lines(spark, folder)
    with pytest.raises(TargetIsInputError):
        write_lines(df, folder)
    assert [r.value for r in read_lines(spark, folder).collect()] == ["keep me"]


def test_draw_rows_empty_table(spark):
    empty = spark.createDataFrame([], "ID BIGINT, Name STRING")
    assert draw_rows(empty, 10, 1).count() == 0
    assert draw_rows(keys_df(spark, [1]), 0, 1).count() == 0


def test_draw_rows_numbers_each_draw_once(spark):
    out = draw_rows(keys_df(spark, [5, 90, 4000], "ID"), 50, 4)
    assert sorted(r.draw_id for r in out.collect()) == list(range(1, 51))
    assert {r.ID for r in out.collect()} <= {5, 90, 4000}


def test_foreign_keys_sparse_and_text_parents(spark):
    children = id_range(spark, 3000, "c")
    for parents in (keys_df(spark, [5, 90, 4000], "p"),
                    spark.createDataFrame([("a",), ("b",)], "p STRING")):
        out = assign_foreign_key(children, parents, "c", "p", "fk", seed=11)
        counts = {r.fk: r["count"] for r in out.groupBy("fk").count().collect()}
        keys = {r.p for r in parents.collect()}
        assert set(counts) == keys
        expect = 3000 / len(keys)
        assert all(abs(n - expect) < 5 * (expect ** 0.5) for n in counts.values())


def test_foreign_keys_follow_row_multiplicity(spark):
    out = assign_foreign_key(id_range(spark, 6000, "c"), keys_df(spark, [1, 1, 2], "p"), "c", "p", "fk", 5)
    ones = out.where(F.col("fk") == 1).count()
    assert abs(ones - 4000) < 5 * (6000 * (2 / 3) * (1 / 3)) ** 0.5


def test_foreign_keys_hot_parent_group(spark):
    # A parent key repeated on far more rows than the heavy-group threshold.
    parents = spark.range(0, 20000).select(F.when(F.col("id") < 9000, F.lit(7)).otherwise(F.col("id")).alias("p"))
    out = assign_foreign_key(id_range(spark, 20000, "c"), parents, "c", "p", "fk", 5)
    sevens = out.where(F.col("fk") == 7).count()
    assert out.count() == 20000 and out.where(F.col("fk").isNull()).count() == 0
    assert abs(sevens - 9000) < 5 * (20000 * 0.45 * 0.55) ** 0.5


def test_foreign_keys_need_parents(spark):
    with pytest.raises(NoParentsError):
        assign_foreign_key(id_range(spark, 3, "c"), keys_df(spark, [], "p"), "c", "p", "fk", 1)
    assert assign_foreign_key(id_range(spark, 0, "c"), keys_df(spark, [], "p"), "c", "p", "fk", 1).count() == 0


def test_reassign_keeps_known_keys(spark):
    child = spark.createDataFrame([(1, 5), (2, None), (3, 99), (4, 6)], "t BIGINT, fk BIGINT")
    parent = keys_df(spark, [5, 6], "p")
    out = {r.t: r.fk for r in reassign_orphans(child, parent, "t", "fk", "p", seed=3).collect()}
    assert out[1] == 5 and out[4] == 6 and out[2] in (5, 6) and out[3] in (5, 6)
    with pytest.raises(NoParentsError):
        reassign_orphans(child, keys_df(spark, [], "p"), "t", "fk", "p", seed=3)


def test_computed_once_keeps_then_releases(spark):
    from pyspark import StorageLevel

    from tablesynth.sources.storage import computed_once

    df = spark.range(100).selectExpr("id", "id * 2 AS twice")
    with computed_once(df) as kept:
        assert kept.storageLevel == StorageLevel.MEMORY_AND_DISK
        assert kept.where("twice % 4 = 0").count() == 50
        assert kept.count() == 100
    assert df.storageLevel == StorageLevel(False, False, False, False, 1)


def test_a_line_break_after_a_number_is_no_part_of_it(spark):
    rows = spark.createDataFrame([("12",), ("12\r",), ("12\n",)], "t string")
    assert [r[0] for r in rows.select(parse_int64(F.col("t"))).collect()] == [12, None, None]


def test_drawn_rows_do_not_depend_on_the_number_of_buckets(spark):
    rows = spark.createDataFrame([(i % 70 or None, f"r{i % 90}") for i in range(400)], "a INT, b STRING")
    one, two, many = (sorted(map(tuple, draw_rows(rows, 200, 3, buckets=n).collect()), key=str) for n in (1, 2, 64))
    assert len(one) == 200 and one == two == many


def test_letters_do_not_depend_on_the_length_bound(spark):
    short, long = ([r.s for r in with_letters(id_range(spark, 50), "s", n, n, "id", 3).orderBy("id").collect()] for n in (64, 65))
    assert [s[:64] for s in long] == short and {len(s) for s in long} == {65}


@pytest.mark.parametrize("name", ["plain", "with space", "per%cent"])
def test_target_named_without_scheme_is_refused_and_input_survives(spark, tmp_path, name):
    folder = str(tmp_path / name)
    write_lines(spark.createDataFrame([("a",), ("b",)], "value STRING"), folder)
    kept = read_lines(spark, folder)
    for target in (folder, f"{folder}/", str(tmp_path)):
        with pytest.raises(TargetIsInputError):
            write_lines(kept, target)
    write_lines(kept, folder + " too")  # a longer name is another folder
    assert sorted(r.value for r in read_lines(spark, folder).collect()) == ["a", "b"]


def test_partition_folders_are_sampled_independently(spark, tmp_path):
    path = str(tmp_path / "one")
    spark.range(500).selectExpr("cast(id as string) value").coalesce(1).write.parquet(path)
    part = glob.glob(path + "/part-*")[0]
    for day in (1, 2):
        os.makedirs(tmp_path / f"lines/day={day}")
        os.link(part, tmp_path / f"lines/day={day}/part-0.parquet")
    kept = sample_lines(spark.read.parquet(str(tmp_path / "lines")), 0.5, 7).select("day", "value").collect()
    first, second = ({r.value for r in kept if r.day == day} for day in (1, 2))
    assert first and second and first != second


def test_malformed_people_line_fails_the_read(spark, tmp_path):
    # The second line is malformed on purpose.
    write_lines(spark.createDataFrame([("1,2.00,3.00,20,Male",), ("x,2.00",)], "value STRING").coalesce(1), str(tmp_path / "p"))
    with pytest.raises(Exception, match="not a people line: x,2.00"):
        read_people(spark, str(tmp_path / "p")).collect()


def test_records_merge_in_one_shuffle(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, "a"), (2, "b"), (3, "c")], "k INT, v STRING")
    records, conflicts = merge_records(rows, "k", ["k", "v"])
    assert records._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert sorted(map(tuple, records.collect())) == [(1, "a"), (3, "c")] and [r.k for r in conflicts.collect()] == [2]


def test_csv_fields_keep_their_line_breaks(spark, tmp_path):
    texts = ["a\nb", "c\r\nd", "e\rf", 'g"\n,h', " i ", "plain"]
    path = str(tmp_path / "breaks")
    write_csv(spark.createDataFrame(list(enumerate(texts)), "n INT, t STRING").repartition(3), path)
    written = b"".join(open(f, "rb").read() for f in glob.glob(path + "/part-*"))
    assert b'0,"a\nb"\r\n' in written and b'1,"c\r\nd"\r\n' in written and b'2,"e\rf"\r\n' in written
    assert all(open(f, "rb").read().startswith(b"n,t\r\n") for f in glob.glob(path + "/part-*"))
    assert [r.t for r in read_csv(spark, path, "n INT, t STRING", multi_line=True, line_end="\r\n").orderBy("n").collect()] == texts
    assert read_csv_records(spark, path, "n,t").count() == len(texts)
