"""The corpus pipeline from end to end. All texts and labels are made up for the tests."""

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_every_stage_keeps_other_columns_and_takes_effect(spark, tmp_path):
    dice = random.Random(4)
    word = lambda: "".join(dice.choices("abcdefgh", k=dice.randint(2, 7)))
    text = lambda n: " ".join(word() for _ in range(n))
    plain = [text(60) for _ in range(140)] + [""] * 30  # empty texts are labelled clean
    toxic = [f"{text(20)} zzyx wwqv {text(20)}" for _ in range(30)]
    passage, item = text(50), text(40)
    rows = list(enumerate([*plain, *toxic]))
    rows += [(200, plain[0]), (201, f"{plain[1]} more"), (202, f"{passage} {text(90)}"), (203, f"{text(90)} {passage}")]
    rows += [(204, f"{text(9)} {item} {text(9)}"), (205, None), (206, ""), (None, text(30)), (207, text(30)), (207, text(31))]
    docs = spark.createDataFrame([(i, t, "mine", i) for i, t in rows], "doc_id long, text string, Row string, count long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, int(170 <= i < 200)) for i in range(200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "Row", "count"]
        docs = corpus_pipeline.saved(docs)
        assert docs.where("`Row` != 'mine' or not count <=> doc_id").isEmpty()
        kept[name] = {(r.doc_id, r.text) for r in docs.collect()}
    ids = {name: {i for i, _ in found} for name, found in kept.items()}
    assert not ids["toxicity"] & set(range(170, 200)) and len(ids["toxicity"] & set(range(170))) > 160
    assert not ids["near duplicates"] & {200, 201}
    cut = dict(kept["repeated passages"])
    assert passage in cut[202] and passage not in cut[203]
    assert 204 in ids["repeated passages"] and 204 not in ids["benchmark decontamination"]
    assert {205, 206, None, 207} <= ids["benchmark decontamination"]
    encoded = corpus_pipeline.run(spark, str(tmp_path))
    assert encoded.count() == len(kept["benchmark decontamination"])
    assert encoded.where(F.col("doc_id") == 206).first().n_tokens == 0


def test_an_empty_corpus_gives_an_empty_result(spark, tmp_path):
    tables = {"documents": "doc_id long, text string", "labels": "doc_id long, toxic int", "benchmark": "item_id long, text string"}
    for name, schema in tables.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
