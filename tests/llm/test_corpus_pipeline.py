"""The whole pipeline on a small table with known toxic, repeated and benchmark documents."""

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_bad_documents_go_and_clean_ones_stay(spark, scratch):
    # Made-up documents: "zorgle" marks a toxic one, tens are copies, some hold a benchmark passage.
    rng = random.Random(20)
    text = lambda n: " ".join(f"w{rng.randrange(3_000)}" for _ in range(n))
    passage = text(30)
    rows = [(i, text(60), f"s{i % 2}", "x") for i in range(600)]
    toxic = [(1_000 + i, f"{text(30)} zorgle {text(30)}", "s0", "x") for i in range(200)]
    copied = [(2_000 + i, rows[i][1].upper(), "s1", "x") for i in range(20)]
    leaked = [(3_000 + i, f"{text(20)} {passage} {text(20)}", "s1", "x") for i in range(20)]
    odd = [(4_000, None, "s0", "x"), (4_001, "", "s0", "x"), (None, text(60), None, "x")]
    docs = rows + toxic + copied + leaked + odd
    columns = "doc_id long, text string, source string, cell string"
    for name, data, schema in (
            ("documents", docs, columns), ("benchmark", [(1, passage)], "item_id long, text string"),
            ("labels", [(i, int("zorgle" in (t or ""))) for i, t, *_ in docs if i is not None], "doc_id long, toxic int")):
        spark.createDataFrame(data, schema).write.parquet(f"{scratch}/{name}.parquet")

    kept, tables = spark.read.parquet(f"{scratch}/documents.parquet"), str(scratch)
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, tables)
        assert kept.columns == ["doc_id", "text", "source", "cell"], name
        kept = spark.createDataFrame(kept.collect(), columns)
    ids = sorted(r.doc_id for r in kept.collect() if r.doc_id is not None)
    assert ids == [*range(600), 4_000]
    assert kept.where("doc_id IS NULL").count() == 1

    mixed = corpus_pipeline.run(spark, tables)
    assert set(mixed.columns) == {"doc_id", "text", "source", "cell", "shard", "shard_row_bytes"}
    repeats = mixed.where("doc_id < 600").groupBy("doc_id").count().agg(F.max("count")).first()[0]
    assert repeats <= 3 and mixed.where("doc_id BETWEEN 1000 AND 3999").count() == 0

    for name in ("documents", "benchmark", "labels"):
        spark.read.parquet(f"{scratch}/{name}.parquet").limit(0).write.parquet(f"{scratch}/empty/{name}.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/empty").count() == 0
