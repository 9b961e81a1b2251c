"""Line samples and sample-then-flag equal a plain Python computation over the same file.

The Python side recomputes every keyed draw with hashlib and applies the key rule
with ``str.strip`` and a regular expression, row by row, in file order.
"""

import hashlib
import os
import random
import re
import tempfile
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

from tablesynth.plans.lines import flag_sampled, sample_lines, sample_then_flag, sampled_lines
from tablesynth.sources.storage import computed_once

P, SEED, TAG = 0.3, 7, "infected"


def made_up_lines(n=300):
    # Made up for the test: people-like lines with repeats, shared keys, padding,
    # blank lines, a header and lines without an integer key.
    rng = random.Random(5)
    lines = []
    for i in range(n):
        key = rng.randint(1, 60)
        kind = rng.random()
        if kind < 0.05:
            lines.append(rng.choice(["", "   ", "\t"]))
        elif kind < 0.10:
            lines.append(rng.choice(["id,x,y,age,gender", "N/A,1,2", "#export continued", "1_000,1"]))
        elif kind < 0.15 and lines:
            lines.append(lines[-1])
        else:
            text = f"{key:03d}" if rng.random() < 0.1 else str(key)
            pad = rng.choice(["", " ", "\t", "　"])
            lines.append(f"{pad}{text},{rng.randint(1, 9999)}.{rng.randint(0, 99):02d},5.00,{i % 50 + 13},Male{pad}")
    return lines


def staged(spark, lines):
    folder = tempfile.mkdtemp(prefix="line-samples-")
    name = "part-0.parquet"
    pq.write_table(pa.table({"value": lines}), os.path.join(folder, name))
    return spark.read.schema("value STRING").parquet(folder), name


def drawn(file_name, row):
    digest = hashlib.md5(f"{SEED}:{TAG}:{file_name}:{row}".encode()).hexdigest()
    return int(digest[:13], 16) / 2**52 < P


def key_of(line):
    stripped = line.strip()
    if stripped == "":
        return "blank", None, stripped
    first = stripped.split(",")[0]
    if re.fullmatch(r"[+-]?[0-9]+", first) and -(2**63) <= int(first) < 2**63:
        return "good", int(first), stripped
    return "bad", None, stripped


def test_sample_lines_keeps_rows_whose_draw_is_below_p(spark):
    lines = made_up_lines()
    df, name = staged(spark, lines)
    want = Counter(v for i, v in enumerate(lines) if drawn(name, i))
    got = Counter(r.value for r in sample_lines(df, P, SEED, TAG).collect())
    assert got == want
    assert 0 < sum(want.values()) < len(lines)


def test_sample_then_flag_matches_python(spark):
    lines = made_up_lines()
    df, name = staged(spark, lines)
    rows = [(key_of(v), drawn(name, i), v) for i, v in enumerate(lines)]
    kept = {k for (kind, k, _), s, _ in rows if kind == "good" and s}
    want_flagged = Counter((f"{line},{'yes' if k in kept else 'no'}", s)
                           for (kind, k, line), s, _ in rows if kind == "good")
    want_bad = Counter(v for (kind, _, _), _, v in rows if kind == "bad")

    flagged, quarantine = sample_then_flag(df, P, SEED, TAG)
    assert Counter((r.value, r.sampled) for r in flagged.collect()) == want_flagged
    assert Counter(r.value for r in quarantine.collect()) == want_bad
    assert {r.source for r in quarantine.collect()} == {"people_lines"}
    assert kept and any(not s for (kind, _, _), s, _ in rows if kind == "good")


def test_kept_classification_gives_the_same_flags(spark):
    df, _ = staged(spark, made_up_lines())
    lazy, _ = sample_then_flag(df, P, SEED, TAG)
    with computed_once(sampled_lines(df, P, SEED, TAG)) as classified:
        kept, _ = flag_sampled(classified)
        assert Counter(tuple(r) for r in kept.collect()) == Counter(tuple(r) for r in lazy.collect())
