"""The corpus pipeline from documents to token ids, on small made-up rows."""

import random

import pytest

import corpus_pipeline
from icucohort.llm.storage import stored


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents with copies, a row delivered twice, null ids and texts; every tenth is toxic."""
    rng = random.Random(2)
    words = [f"w{i}" for i in range(400)]
    rows = [(i, " ".join(rng.choices(words, k=60)) + (" vileterm" * 3 if i % 10 == 0 else ""), "en", f"s{i % 2}", 1) for i in range(300)]
    rows += [(1000 + i, rows[i][1], "en", "s0", 1) for i in range(1, 6)]  # copies of documents 1 to 5
    rows += [rows[7], (None, "a text without an id", "en", "s1", 1), (None, None, None, None, None), (2000, None, "en", None, 0)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 10 == 0)) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_each_stage_does_its_work(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, folder), name)
        kept[name] = [r["doc_id"] for r in docs.select("doc_id").collect()]
        assert name == "token_ids" or docs.columns == columns
    clean = {i for i in range(300) if i % 10}
    assert clean | {1001, 2000} <= set(kept["toxicity"]) and not {0, 10, 290} & set(kept["toxicity"])
    assert sorted(i for i in kept["near_duplicates"] if i is not None) == sorted(clean | {2000})
    assert kept["near_duplicates"].count(None) == 2 and kept["source_mix"].count(None) == 2
    assert max(kept["source_mix"].count(i) for i in clean) <= 2
    assert sorted(map(str, kept["token_ids"])) == sorted(map(str, kept["source_mix"]))
    assert docs.where("n_tokens > 0").count() > 200


def test_no_documents(spark, folder, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
