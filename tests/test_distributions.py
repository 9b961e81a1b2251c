"""Generated values follow their distributions (counts within 5 standard deviations)."""

import math
from collections import Counter

from pyspark.sql import functions as F

from tablesynth.operators.columns import ASCII_LETTERS, id_range, with_choice, with_letters
from tablesynth.operators.sampling import bernoulli_sample
from tablesynth.plans.population import people
from tablesynth.plans.retail import customers

N = 60_000


def within(count, n, p, sigmas=5.0):
    return abs(count - n * p) <= sigmas * math.sqrt(n * p * (1 - p)) + 1e-9


def test_people_columns(spark):
    rows = people(spark, N, seed=7).collect()
    ages = Counter(r.age for r in rows)
    assert set(ages) == set(range(13, 71))
    assert all(within(c, N, 1 / 58) for c in ages.values())
    genders = Counter(r.gender for r in rows)
    assert set(genders) == {"Male", "Female"} and within(genders["Male"], N, 0.5)
    for col in ("x", "y"):
        vals = [float(getattr(r, col)) for r in rows]
        assert min(vals) >= 1 and max(vals) <= 10000
        bins = Counter(min(int((v - 1) / (9999 / 100)), 99) for v in vals)
        assert all(within(bins[b], N, 0.01) for b in range(100))


def test_people_columns_uncorrelated(spark):
    df = people(spark, N, seed=7).select(F.col("x").cast("double"), F.col("y").cast("double"),
                                         F.col("age").cast("double"),
                                         (F.col("gender") == "Male").cast("double").alias("g"))
    cols = ["x", "y", "age", "g"]
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            assert abs(df.stat.corr(a, b)) < 5 / math.sqrt(N)


def test_customer_names_and_salaries(spark):
    rows = customers(spark, 20_000, seed=3).collect()
    lengths = Counter(len(r.Name) for r in rows)
    assert set(lengths) == set(range(10, 21))
    assert all(within(c, 20_000, 1 / 11) for c in lengths.values())
    letters = Counter(ch for r in rows for ch in r.Name)
    total = sum(letters.values())
    assert set(letters) == set(ASCII_LETTERS)
    assert all(within(c, total, 1 / 52) for c in letters.values())
    assert all(18 <= r.Age <= 100 and 1 <= r.CountryCode <= 500 for r in rows)
    assert all(100 <= float(r.Salary) <= 10_000_000 for r in rows)


def test_choice_and_letter_positions_independent(spark):
    df = with_choice(id_range(spark, N), "c", ["a", "b", "c"], "id", 5)
    counts = Counter(r.c for r in df.collect())
    assert all(within(counts[v], N, 1 / 3) for v in "abc")
    words = [r.s for r in with_letters(id_range(spark, 20_000), "s", 8, 8, "id", 5).collect()]
    for pos in (0, 5, 6, 7):
        c = Counter(w[pos] for w in words)
        assert all(within(c[ch], 20_000, 1 / 52) for ch in ASCII_LETTERS)


def test_sample_size(spark):
    kept = bernoulli_sample(id_range(spark, 200_000), 0.02, "id", 42).count()
    assert within(kept, 200_000, 0.02)
