"""All stages in a row over documents with planted copies, benchmark text, keys and odd rows."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from table_checks import tables_dir
from tablesynth.llm.byte_pairs import decode_ids
from tablesynth.sources.storage import written

ODD_IDS = (900_001, 900_002, 900_003)
COPIES = 1_000_000


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """The small tables, with changes to documents that are labelled good; the keys and odd texts are made up."""
    folder, out = tables_dir("sf0.001"), str(tmp_path_factory.mktemp("planted"))
    labels, items, docs = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("labels", "benchmark", "documents"))
    good = labels.where("quality = 1 and toxic = 0").join(docs.where("n_chars > 600"), "doc_id", "left_semi")
    ids = [r.doc_id for r in good.orderBy("doc_id").select("doc_id").limit(30).collect()]
    copied, tested, keyed = ids[:10], ids[10:20], ids[20:]
    item = items.orderBy(F.length("text").desc(), "item_id").first().text
    text = (F.when(F.col("doc_id").isin(tested), F.concat("text", F.lit(f" {item}")))
            .when(F.col("doc_id").isin(keyed), F.concat("text", F.lit(' password = "hunter2Hunter2"'))).otherwise(F.col("text")))
    changed = docs.withColumn("text", text)
    copies = docs.where(F.col("doc_id").isin(copied)).withColumn("doc_id", F.col("doc_id") + COPIES)
    odd = spark.createDataFrame(list(zip(ODD_IDS, (None, "", "\n \t"), (None, "en", "xx"), (None, "s", "s"), (None, 0, 3))), docs.schema)
    changed.union(copies).union(odd).write.parquet(f"{out}/documents.parquet")
    labels.write.parquet(f"{out}/labels.parquet")
    items.write.parquet(f"{out}/benchmark.parquet")
    return out, copied, tested, keyed


def test_every_stage_takes_effect(spark, planted):
    folder, copied, tested, keyed = planted
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
        assert docs.columns == columns
        kept.append({r.doc_id: r.text for r in docs.collect()})
    good, single, clean, masked = kept
    assert set(good) >= set(single) >= set(clean) == set(masked)
    # Each stage is held to what the one before it left.
    assert len(good.keys() & {*copied, *tested, *keyed}) >= 27
    assert not single.keys() & {i + COPIES for i in copied if i in good}
    assert not clean.keys() & set(tested) and single.keys() & set(tested)
    assert all("hunter2" not in (masked[i] or "") and "hunter2" in clean[i] for i in masked.keys() & set(keyed))
    assert masked.keys() & set(keyed)

    encoded = corpus_pipeline.run(spark, folder)
    decoded = {r.doc_id: r.text for r in decode_ids(encoded, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).collect()}
    assert decoded == {i: text or "" for i, text in masked.items()}


def test_no_documents(spark, planted, tmp_path):
    folder = planted[0]
    for table in ("labels", "benchmark", "documents"):
        rows = spark.read.parquet(f"{folder}/{table}.parquet")
        (rows.limit(0) if table == "documents" else rows).write.parquet(f"{tmp_path}/{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
