"""Quality classifier from two views of a document that teach each other.

One classifier sees the words of a text, the other its metadata: source, language, length and
layout. In each round both label the unlabelled part of a bounded sample, and what one view is
sure of becomes training data for the other. On labels kept back from both, their scores are
calibrated and combined; the result scores every document.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.boosting import Trees, grow_trees, text_shape
from salesmart.llm.common import read, text_batches

SAMPLE_ROWS = 24_000
ROUNDS = 3
SURE = 0.97
BUCKETS = 1 << 18
STEM = 4
LIFT = 4
TEXTS_AT_ONCE = 200

_WORD = re.compile(r"[^\W\d_]+")


def word_buckets(text: str | None) -> list[int]:
    """Hash buckets of the distinct words of a text and of their first letters."""
    words = set(_WORD.findall((text or "").lower()))
    stems = {w[:STEM] + "*" for w in words}
    return sorted({zlib.crc32(w.encode()) % BUCKETS for w in words | stems})


def metadata(lang: str | None, source: str | None, text: str | None) -> list[float]:
    """Figures for the metadata view; source and language enter as hash codes."""
    code = lambda s: float(zlib.crc32((s or "").encode()) % 64)
    return [code(lang), code(source), *text_shape(text)[1]]


def fit_words(rows: list[np.ndarray], y: np.ndarray, steps: int = 150, shrink: float = 0.1) -> np.ndarray:
    """Logistic regression on word buckets; the last weight is the bias.

    Only buckets count that bad texts have at least ``LIFT`` times as often as good ones, by more
    than chance (a chi-square of 20); common words would add up to noise in long texts.
    """
    # a sample has many more buckets in all than buckets that count, so they are only laid out a few texts at a time
    bad, every = np.zeros(BUCKETS), np.zeros(BUCKETS, dtype=np.int64)
    for at in range(0, len(rows), TEXTS_AT_ONCE):
        some = rows[at:at + TEXTS_AT_ONCE]
        bucket = np.concatenate(some)
        bad += np.bincount(bucket, np.repeat(y[at:at + TEXTS_AT_ONCE], [len(r) for r in some]), BUCKETS)
        every += np.bincount(bucket, minlength=BUCKETS)
    all_bad, total = max(y.sum(), 1), len(y)
    good, all_good = every - bad, max(total - all_bad, 1)
    spread = np.maximum(every / total * (1 - every / total), 1e-12) * (1 / all_bad + 1 / all_good)
    counts = ((bad / all_bad - good / all_good) ** 2 / spread > 20) & (bad / all_bad > LIFT * good / all_good)
    held = [r[counts[r]] for r in rows]
    bucket, row = np.concatenate(held), np.repeat(np.arange(len(rows)), [len(r) for r in held])
    weights, travelled = np.zeros(BUCKETS + 1), np.full(BUCKETS + 1, 1e-8)
    for _ in range(steps):
        score = np.bincount(row, weights[bucket], len(rows)) + weights[-1]
        error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - y) / len(rows)
        slope = np.append(np.bincount(bucket, error[row], BUCKETS), error.sum()) + shrink * weights / len(rows)
        travelled += slope ** 2
        weights -= 0.3 * slope / np.sqrt(travelled)
    return weights


def score_words(rows: list[np.ndarray], weights: np.ndarray) -> np.ndarray:
    return np.array([weights[r].sum() for r in rows]) + weights[-1]


def combine(a: np.ndarray, b: np.ndarray, y: np.ndarray, steps: int = 3000) -> np.ndarray:
    """Weights ``(a, b, 1)`` for which the sum is the log-odds of ``y``."""
    x = np.stack([a, b, np.ones(len(a))])
    scale = np.maximum(np.abs(x).mean(axis=1), 1e-6)
    x = x / scale[:, None]
    w = np.array([0.5, 0.5, 0.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip((x * w[:, None]).sum(axis=0), -30, 30)))
        w = w - 0.3 * (x * (p - y)).mean(axis=1)
    return w / scale


def learn_views(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> tuple[np.ndarray, Trees, np.ndarray] | None:
    """Word weights, metadata trees and how to combine them.

    Learns from at most ``rows`` documents, half of them labelled and half not, each half chosen
    by a hash of the id, so few labels among many documents are all used. A document counts as
    bad if it is labelled toxic or of low quality. None if too few of either kind are labelled,
    as in an empty table.
    """
    text_batches(docs.sparkSession)
    ids = docs.where("doc_id is not null").select("doc_id").distinct()
    marks = (labels.groupBy("doc_id")
             .agg(F.max(((F.coalesce("quality", F.lit(1)) == 0) | (F.coalesce("toxic", F.lit(0)) == 1)).cast("int")).alias("bad")))
    mixed = [F.xxhash64("doc_id"), "doc_id"]
    labelled = ids.join(marks, "doc_id").orderBy(*mixed).limit(rows // 2)
    others = ids.join(marks, "doc_id", "left_anti").orderBy(*mixed).limit(rows - rows // 2)
    sample = docs.join(F.broadcast(labelled.unionByName(others, allowMissingColumns=True)), "doc_id")

    def views(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            d = batch.to_pydict()
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(d["doc_id"], pa.int64()), "bad": pa.array(d["bad"], pa.int32()),
                "words": pa.array([np.array(word_buckets(t), "<i4").tobytes() for t in d["text"]], pa.binary()),
                "meta": pa.array([metadata(*x) for x in zip(d["lang"], d["source"], d["text"], strict=True)], pa.list_(pa.float64()))})

    seen = (sample.select("doc_id", "bad", "lang", "source", "text")
            .mapInArrow(views, "doc_id long, bad int, words binary, meta array<double>").toArrow().to_pandas())
    seen = seen.sort_values(["doc_id", "words"]).reset_index(drop=True)
    known = seen["bad"].notna().to_numpy()
    back = known & (np.arange(len(seen)) % 4 == 0)  # kept back for the calibration
    truth = seen["bad"].fillna(0).to_numpy(dtype=float)
    if min(np.bincount(truth[known & ~back].astype(int), minlength=2).min(),
           np.bincount(truth[back].astype(int), minlength=2).min()) < 2:
        return None
    words = [np.frombuffer(w, "<i4") for w in seen["words"]]
    meta = np.stack(seen["meta"])
    told = {view: np.where(known & ~back, truth, np.nan) for view in ("words", "meta")}
    for step in range(ROUNDS):
        use = ~np.isnan(told["words"])
        weights = fit_words([w for w, u in zip(words, use, strict=True) if u], told["words"][use])
        use = ~np.isnan(told["meta"])
        trees = grow_trees(meta[use], told["meta"][use], set(), trees=40)
        a, b = score_words(words, weights), trees.score(meta)
        if step < ROUNDS - 1:
            limit = np.log(SURE / (1 - SURE))
            for view, other in (("words", b), ("meta", a)):
                told[view] = np.where(~known & (np.abs(other) > limit), other > 0, np.where(known & ~back, truth, np.nan))
    return weights, trees, combine(a[back], b[back], truth[back])


def classify(docs: DataFrame, model: tuple[np.ndarray, Trees, np.ndarray] | None) -> DataFrame:
    """Add ``word_score``, ``metadata_score``, ``bad_probability`` and ``kept`` to every row.

    The scores are log-odds of the single views. A row is kept if it is more likely good than
    bad. Null texts and metadata count as empty; without a model nothing is known against a
    document and it is kept. Repeated rows are scored alike; columns of these names are replaced.
    """
    text_batches(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("word_score double, metadata_score double, bad_probability double")
    def score(lang: pd.Series, source: pd.Series, text: pd.Series) -> pd.DataFrame:
        if sent.value is None or not len(text):
            return pd.DataFrame({c: np.zeros(len(text)) for c in ("word_score", "metadata_score", "bad_probability")})
        weights, trees, mix = sent.value
        a = score_words([np.array(word_buckets(t), dtype=np.int64) for t in text], weights)
        b = trees.score(np.array([metadata(*x) for x in zip(lang, source, text, strict=True)]))
        odds = np.clip(mix[0] * a + mix[1] * b + mix[2], -30, 30)
        return pd.DataFrame({"word_score": a, "metadata_score": b, "bad_probability": 1 / (1 + np.exp(-odds))})

    names = ("word_score", "metadata_score", "bad_probability")
    return (docs.withColumn("_views", score("lang", "source", "text"))
            .withColumns({c: F.col("_views")[c] for c in names}).drop("_views")
            .withColumn("kept", F.col("bad_probability") <= 0.5))


def classify_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of both views and the verdict for every document."""
    docs = read(spark, sf_dir, "documents").select("doc_id", "lang", "source", "text")
    model = learn_views(docs, read(spark, sf_dir, "labels"))
    return classify(docs, model).drop("lang", "source", "text")
