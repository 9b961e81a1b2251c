"""Text files by line number, files of any schema, outbreak clusters and the fit of totals."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablesynth.operators.records import parse_delimited
from tablesynth.plans import exposure
from tablesynth.plans.exposure import outbreak_clusters, traced_contacts
from tablesynth.plans.lines import text_sample_job
from tablesynth.plans.regression import fit_totals
from tablesynth.sources.files import TargetIsInputError, number_lines, read_lines, read_written_lines


@pytest.fixture
def text_folder(tmp_path):
    """Three files of which the last is the longest, with blank, repeated and CRLF lines."""
    lines = [f"line {i // 2}" if i % 7 else "" for i in range(5000)]
    for name, part in (("a", lines[:10]), ("b", []), ("c", lines[10:])):
        (tmp_path / f"{name}.txt").write_bytes("".join(x + ("\r\n" if i % 2 else "\n") for i, x in enumerate(part)).encode())
    return str(tmp_path), lines


def test_lines_are_numbered_over_files_and_splits(spark, text_folder):
    folder, lines = text_folder
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        found = {r.line_no: r.value for r in number_lines(read_lines(spark, folder)).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found == dict(enumerate(lines, 1))


def test_text_sample_keeps_order_and_its_input(spark, text_folder, tmp_path_factory):
    folder, lines = text_folder
    out = str(tmp_path_factory.mktemp("sample") / "out")
    kept = sorted(map(tuple, text_sample_job(read_lines(spark, folder), out, 0.1).collect()))
    assert all(lines[n - 1] == v for n, v in kept) and abs(len(kept) - 500) < 5 * math.sqrt(450)
    assert [r.value for r in number_lines(read_written_lines(spark, out)).orderBy("line_no").collect()] == [v for _, v in kept]
    with pytest.raises(TargetIsInputError):
        text_sample_job(read_lines(spark, folder), folder)


def test_delimited_lines_of_any_schema(spark):
    """Made-up lines, most of them malformed on purpose."""
    lines = ["1,2.50, a", "+01,,", ",,", "", "1,2.505,a", "1,2", "1,2,3,4", "x,1,a", "3000000000,1,a", "1,12345,a", "1\n,1,a", "-2,3,\"q\""]
    split = parse_delimited(spark.createDataFrame([(x,) for x in lines], "value string"), "value INT, fields DECIMAL(5,2), _0 STRING")
    rows = {(r[0], None if r[1] is None else str(r[1]), r[2]) for r in split.good.collect()}
    assert rows == {(1, "2.50", " a"), (1, None, None), (None, None, None), (-2, "3.00", '"q"')}
    assert sorted(r.value for r in split.quarantine.collect()) == sorted(lines[4:11])


def test_contacts_of_contacts_equal_a_plain_search(spark):
    """A crowd, a long row of people, several at one point, and some just out of reach."""
    draw = random.Random(8)
    people = [(i, round(draw.uniform(0, 400), 2), round(draw.uniform(0, 400), 2)) for i in range(250)]
    people += [(300 + i, 1000.0 + 20 * i, 1000.0) for i in range(9)] + [(400, 1180.01, 1000.0), (401, 1000.0, 1000.0), (402, 1000.0, 1000.0)]
    reported = {3, 77, 140, 304, 401, 402, 999}
    near = {i: [j for j, u, v in people if i != j and round((x - u) * 100) ** 2 + round((y - v) * 100) ** 2 <= 2000**2] for i, x, y in people}
    want = {i: (0, i) for i in near if i in reported}
    last = list(want)
    while last:
        ends = {}
        for i in last:
            for j in near[i]:
                if j not in want:
                    ends[j] = min(ends.get(j, (want[i][0] + 1, want[i][1])), (want[i][0] + 1, want[i][1]))
        want |= ends
        last = list(ends)
    rows = spark.createDataFrame(people, "id long, x double, y double").select("id", F.col("x").cast("decimal(7,2)"), F.col("y").cast("decimal(7,2)"))
    reports = spark.createDataFrame([(i,) for i in reported for _ in range(2)], "id long")
    found = traced_contacts(rows, reports).collect()
    assert {r.id: (r.steps, r.source_id) for r in found} == want and len(found) == len(want) and max(s for s, _ in want.values()) >= 4
    assert traced_contacts(rows, reports.limit(0)).count() == 0


@pytest.mark.parametrize("strips", [1, exposure.STRIPS])
def test_clusters_equal_all_pairs(spark, monkeypatch, strips):
    monkeypatch.setattr(exposure, "STRIPS", strips)
    draw = random.Random(5)
    people = [(i, round(draw.uniform(1, 1500), 2), round(draw.uniform(1, 1500), 2)) for i in range(230)]
    people += [(900, 5000.0, 5000.0), (901, 5100.0, 5000.0), (902, 5200.01, 5000.0), (903, 5000.0, 5000.0), (904, 5060.0, 5080.0)]
    least = {i: i for i, _, _ in people}
    for _ in people:
        before = dict(least)
        for i, x, y in people:
            for j, u, v in people:
                if round((x - u) * 100) ** 2 + round((y - v) * 100) ** 2 <= 10_000**2:
                    least[i] = min(least[i], least[j])
        if least == before:
            break
    rows = spark.createDataFrame(people, "id long, x double, y double").select("id", F.col("x").cast("decimal(7,2)"), F.col("y").cast("decimal(7,2)"))
    found = {r.id: (r.cluster_id, r.cluster_size) for r in outbreak_clusters(rows, rows.select("id")).collect()}
    sizes = list(least.values())
    assert found == {i: (c, sizes.count(c)) for i, c in least.items()}
    assert outbreak_clusters(rows, rows.select("id").limit(0)).count() == 0


def test_fit_equals_least_squares(spark):
    draw = random.Random(6)
    customers = [(i, draw.randint(18, 100), draw.randint(10_000, 10**9) / 100) for i in range(40)]
    purchases = [(draw.randint(0, 45), draw.randint(1000, 200_000) / 100, draw.randint(1, 15)) for _ in range(300)]
    c = spark.createDataFrame(customers, "ID long, Age int, Salary double").withColumn("Salary", F.col("Salary").cast("decimal(10,2)"))
    p = spark.createDataFrame(purchases, "CustID long, TransTotal double, TransNumItems int").withColumn("TransTotal", F.col("TransTotal").cast("decimal(6,2)"))
    known = [(t, 1, n, *customers[i][1:]) for i, t, n in purchases if i < 40]
    data = np.array(known, float)
    scale = np.array([1, 1, 1, 1e6])
    want = np.linalg.lstsq(data[:, 1:] / scale, data[:, 0], rcond=None)[0] / scale
    row = fit_totals(p, c).first()
    assert row.purchases == len(known) and np.allclose(row[1:5], want, rtol=1e-6)
    errors = data[:, 0] - data[:, 1:] @ want
    assert math.isclose(row.r2, 1 - errors @ errors / ((data[:, 0] - data[:, 0].mean()) ** 2).sum(), rel_tol=1e-6)
    assert tuple(fit_totals(p.limit(0), c).first()) == (0, None, None, None, None, None)
    assert fit_totals(p.withColumn("TransNumItems", F.lit(3)), c).first().r2 is None
