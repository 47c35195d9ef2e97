"""Every stage of the corpus pipeline on made-up odd rows: nulls, repeats, extra columns, no rows at all."""

import pytest

import corpus_pipeline

PLAIN = " ".join(f"word{i} and{i % 7} some{i % 11} more{i % 13}" for i in range(60))


@pytest.fixture(scope="module")
def odd(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    item = spark.read.parquet(f"{small_dir}/benchmark.parquet").where("length(text) > 60").first()["text"]
    texts = {1: PLAIN, 2: PLAIN, 3: None, 4: "", 5: f"{PLAIN[::-1]} {item}", None: "no id " + PLAIN.upper()}
    rows = spark.createDataFrame([*texts.items(), (1, PLAIN)], "doc_id long, text string")
    whole = docs.where("false").unionByName(rows, allowMissingColumns=True)
    # doc_id last, and a column whose name the stages use themselves
    return whole.selectExpr("text", *(c for c in docs.columns if c not in ("doc_id", "text")), "'mine' kept", "doc_id")


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_takes_odd_rows(spark, small_dir, odd, name, stage):
    got = stage(spark, odd, small_dir)
    ids = [r["doc_id"] for r in got.collect()]
    if name == "packing":
        assert sorted(set(ids) - {None}) == [1, 2, 3, 4, 5] and None in ids
    else:
        assert got.columns == odd.columns
        assert all(r["kept"] == "mine" for r in got.collect())
    if name == "near duplicates":
        assert ids.count(1) == 1 and 2 not in ids and {3, 4, 5, None} <= set(ids)
    if name == "benchmark decontamination":
        assert 5 not in ids and ids.count(1) == 2 and {2, 3, 4, None} <= set(ids)
    assert stage(spark, odd.where("false"), small_dir).count() == 0
