"""The whole corpus pipeline over a small folder of made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline
from stratus.sources.stored import new_folder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(r: random.Random, n: int) -> str:
    return " ".join("".join(r.choices("the and ing of to er re on".split(), k=3)) for _ in range(n))


def tables(spark, rows, items) -> str:
    folder = new_folder(spark, "pipeline-test")
    spark.createDataFrame([(*row, len(row[1] or "")) for row in rows], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_takes_effect(spark):
    r = random.Random(1)
    clean = {i: prose(r, 120) for i in range(80)}
    item = prose(r, 20)
    rows = [(i, t, "en", "news") for i, t in clean.items()]
    rows += [(100, clean[3].upper(), "en", "news"), (101, clean[4] + " end", "en", "news"),
             (102, f"{prose(r, 60)} {item} {prose(r, 60)}", "en", "news"), (103, "12 34 !!", None, None), (104, None, None, None),
             (105, "", "en", None)]
    got = corpus_pipeline.run(spark, tables(spark, rows, [(1, item), (2, None)])).collect()
    kept = {x["doc_id"] for x in got}
    assert kept & {3, 100} == {100} and len(kept & {4, 101}) == 1 and not kept & {102, 103, 104, 105}
    assert set(clean) - {3, 4} <= kept and all(x["copies"] >= 1 for x in got)


def test_no_documents(spark):
    assert corpus_pipeline.run(spark, tables(spark, [], [])).count() == 0
