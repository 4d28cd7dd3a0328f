"""The corpus pipeline on a small corpus with one planted case for each stage.  All texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_each_stage_acts_on_what_the_one_before_kept(spark, scratch, monkeypatch):
    rng = random.Random(11)
    good = lambda: "the good text of a page " + " ".join(f"word{rng.randrange(10**6)}" for _ in range(80))
    passage = " ".join(f"question{i}" for i in range(12))
    texts = {i: good() for i in range(60)}
    planted = {100: texts[3].rsplit(" ", 1)[0] + " changed", 101: f"{good()} {passage} {good()}", 102: "too short", 103: None}
    rows = [(i, t, ("en", "de")[i % 2], f"s{i % 3}", {"a": i}) for i, t in (texts | planted).items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, more map<string,long>").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    monkeypatch.setattr(corpus_pipeline, "work_path", lambda spark, name: f"{scratch}/{name}")

    sharded = corpus_pipeline.run(spark, scratch)
    kept = [{r["doc_id"] for r in spark.read.parquet(f"{scratch}/corpus/stage={n}").select("doc_id").collect()} for n in range(1, 6)]
    assert kept[0] == set(texts) | {100, 101}
    assert kept[1] == set(texts) | {101}
    assert kept[2] == set(texts)
    assert kept[3] < kept[2] and 20 <= len(kept[3]) <= 30
    assert kept[4] == kept[3]
    assert sharded.columns == ["doc_id", "text", "lang", "source", "more", "shard"]
    assert sharded.agg(F.countDistinct("shard"), F.count("*")).first() == (8, len(kept[3]))
