"""From raw documents to packed training sequences, in five stages.

``STAGES`` names the stages in order. Each is a function ``(spark, docs, sf_dir)`` over all
documents that the stage before kept, and returns the columns it was given; the last returns
the packed pieces. ``sf_dir`` holds the tables that stages learn from (``labels``) or look for
(``benchmark``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.boosting import judge_quality, learn_rules
from salesmart.llm.common import read, stored
from salesmart.llm.contamination import find_items
from salesmart.llm.cotraining import classify, learn_views
from salesmart.llm.group_join import similar_documents
from salesmart.llm.packing import pack


def _whole(docs: DataFrame, *inputs: str) -> DataFrame:
    """The named columns, with each whole row kept beside them in ``_row``."""
    return docs.select(F.struct("*").alias("_row"), *inputs)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or look like junk to the boosted trees."""
    trees = learn_rules(docs, read(spark, sf_dir, "labels"))
    return judge_quality(_whole(docs, "text"), trees).where("kept").select("_row.*")


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the two trained views together find toxic or of low quality."""
    model = learn_views(docs, read(spark, sf_dir, "labels"))
    return classify(_whole(docs, "lang", "source", "text"), model).where("kept").select("_row.*")


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Texts are near duplicates from 0.8 on, over runs of five words. Documents without an id
    belong to no group and stay.
    """
    first = similar_documents(docs, width=5, percent=80).where("doc_id = component_id").select("doc_id").distinct()
    one_each = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return one_each.unionByName(docs.where("doc_id is null")).select(docs.columns)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, also a slightly edited one."""
    found = find_items(_whole(docs, "text"), read(spark, sf_dir, "benchmark"))
    return found.where(F.size("leaks") == 0).select("_row.*")


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into pieces and place these in sequences of 1024 tokens."""
    return pack(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written and read back."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
