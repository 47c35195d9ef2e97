"""Quality rules: figures of a text's shape, and boosted trees that judge them.

The trees are grown on a bounded sample of labelled documents. A feature can be held monotonic:
more of it never makes a text look better. The grown trees are flattened into node arrays,
which score a whole batch of texts with a few numpy steps per tree level.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.common import read, text_batches

SYMBOLS = b"#*$%&|<>"
TRAINING_ROWS = 16_000
MIN_WORDS = 50

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# features of the trees; those in RISING only ever add to the suspicion of junk
SHARES = ["log_words", "word_length", "symbols_per_word", "duplicate_lines", "repeated_words", "distinct_words",
          "top_word", "upper_case", "digits", "marks", "bars", "words_per_line"]
RISING = {"symbols_per_word", "duplicate_lines", "repeated_words", "top_word", "bars"}

_DIGITS = bytes(range(48, 58))
_MARKS = b"!?;:"
_UPPER = bytes(range(65, 91))


def text_shape(text: str | None) -> tuple[list[int], list[float]]:
    """The counts and the tree features of one text; words are cut at ASCII white space."""
    raw = (text or "").encode()
    words = raw.split()
    n = len(words)
    if not n:
        return [0] * len(COUNTS), [0.0] * len(SHARES)
    codes: dict[bytes, int] = {}
    ids = np.fromiter((codes.setdefault(w, len(codes)) for w in words), np.int64, n)
    seen = np.bincount(ids)
    repeated = 0
    if n >= 3:
        if len(codes) < 2_000_000:  # three word numbers fit one 64-bit key
            keys = (ids[:-2] * len(codes) + ids[1:-1]) * len(codes) + ids[2:]
        else:
            keys = np.unique(np.stack([ids[:-2], ids[1:-1], ids[2:]], axis=1), axis=0, return_inverse=True)[1].ravel()
        _, at, times = np.unique(keys, return_inverse=True, return_counts=True)
        again = times[at] > 1
        covered = np.zeros(n, dtype=bool)
        for shift in range(3):
            covered[shift:n - 2 + shift] |= again
        repeated = int(covered.sum())
    lines = [x for x in raw.split(b"\n") if x.strip()]
    duplicates = len(lines) - len(set(lines))
    size = sum(map(len, words))
    # continuation bytes of UTF-8 are no characters of their own
    octets = np.frombuffer(raw, dtype=np.uint8)
    chars = size - int(((octets & 0xC0) == 0x80).sum())
    symbols = len(raw) - len(raw.translate(None, SYMBOLS))
    count = lambda some: len(raw) - len(raw.translate(None, some))
    return ([n, chars, symbols, duplicates, repeated],
            [float(np.log1p(n)), chars / n, symbols / n, duplicates / len(lines), repeated / n, len(codes) / n,
             float(seen.max()) / n, count(_UPPER) / max(chars, 1), count(_DIGITS) / max(chars, 1),
             count(_MARKS) / n, raw.count(b"|") / n, n / len(lines)])


@dataclass
class Trees:
    """Boosted trees as node arrays, one row per tree; children of node i are 2i+1 and 2i+2."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Log-odds for each row of ``x``."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        depth = int(np.log2(self.value.shape[1] + 1)) - 1
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node]
        return total


def grow_trees(x: np.ndarray, y: np.ndarray, rising: set[int], trees: int = 60, depth: int = 3,
               rate: float = 0.3, bins: int = 64, smooth: float = 5.0) -> Trees:
    """Fit boosted trees for the log-odds of ``y`` (0 or 1).

    Features in ``rising`` are monotonic: a split that would lower the value on their larger
    side is not made, and the values below a split stay on their side of its middle.
    """
    n, width = x.shape
    cuts = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, bins + 1)[1:-1])) for j in range(width)]
    binned = np.stack([np.searchsorted(cuts[j], x[:, j], side="left") for j in range(width)], axis=1)
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    nodes, inner = 2 ** (depth + 1) - 1, 2 ** depth - 1
    out = Trees(np.zeros((trees, nodes), np.int64), np.full((trees, nodes), np.inf), np.zeros((trees, nodes)),
                float(np.log(share / (1 - share))))
    score = np.full(n, out.base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, curve = y - p, p * (1 - p)
        node = np.zeros(n, dtype=np.int64)
        low, high = np.full(nodes, -np.inf), np.full(nodes, np.inf)
        for k in range(nodes):
            rows = np.nonzero(node == k)[0]
            g, h = slope[rows].sum(), curve[rows].sum()
            out.value[t, k] = np.clip(g / (h + smooth), low[k], high[k]) * rate
            if k >= inner:
                continue
            best = (1e-6, 0, len(x), 0.0)
            for j in range(width):
                gl = np.cumsum(np.bincount(binned[rows, j], slope[rows], len(cuts[j]) + 1))[:-1]
                hl = np.cumsum(np.bincount(binned[rows, j], curve[rows], len(cuts[j]) + 1))[:-1]
                left = np.clip(gl / (hl + smooth), low[k], high[k])
                right = np.clip((g - gl) / (h - hl + smooth), low[k], high[k])
                gain = gl ** 2 / (hl + smooth) + (g - gl) ** 2 / (h - hl + smooth) - g ** 2 / (h + smooth)
                if j in rising:
                    gain = np.where(left <= right, gain, -1)
                if len(gain) and gain.max() > best[0]:
                    c = int(gain.argmax())
                    best = (gain[c], j, c, (left[c] + right[c]) / 2)
            _, j, c, middle = best
            low[2 * k + 1:2 * k + 3], high[2 * k + 1:2 * k + 3] = low[k], high[k]
            if c < len(x) and best[0] > 1e-6:
                out.feature[t, k], out.threshold[t, k] = j, cuts[j][c]
                if j in rising:
                    high[2 * k + 1], low[2 * k + 2] = min(high[k], middle), max(low[k], middle)
            node[rows] = 2 * k + 1 + (x[rows, out.feature[t, k]] > out.threshold[t, k])
        score = score + out.value[t, node]
    return out


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """At most ``rows`` labelled documents, chosen by a hash of their id, with their text."""
    chosen = (labels.select("doc_id", "quality", "toxic").where("doc_id is not null")
              .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def learn_rules(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Trees | None:
    """Trees that tell low quality, learned from at most ``rows`` labelled documents.

    None if the labels lack one of the two classes.
    """
    text_batches(docs.sparkSession)

    def shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({
                "bad": [int(q == 0) for q in batch.column("quality").to_pylist()],
                "shape": pa.array([text_shape(t)[1] for t in batch.column("text").to_pylist()], pa.list_(pa.float64()))})

    sample = (labelled_sample(docs, labels.where("quality is not null"), rows).select("text", "quality")
              .mapInArrow(shapes, "bad long, shape array<double>").toPandas())
    if sample["bad"].nunique() < 2:
        return None
    rising = {i for i, name in enumerate(SHARES) if name in RISING}
    order = np.lexsort(np.stack(sample["shape"]).T)  # the result does not depend on the order of the rows
    return grow_trees(np.stack(sample["shape"])[order], sample["bad"].to_numpy(dtype=float)[order], rising)


def judge_quality(docs: DataFrame, trees: Trees | None) -> DataFrame:
    """Add the counts, ``base_failed`` and ``kept`` to every row of ``docs``.

    The base rules fail a text with fewer than 50 words or with more than half of its words in
    repeated three-word windows; the trees judge the rest. A null or empty text has no words and
    fails; without trees the base rules decide alone. Repeated rows are judged each on its own;
    columns of these names are replaced.
    """
    text_batches(docs.sparkSession)

    @F.pandas_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, junk double")
    def judge(texts: pd.Series) -> pd.DataFrame:
        shapes = [text_shape(t) for t in texts]
        out = pd.DataFrame([s[0] for s in shapes], columns=COUNTS)
        out["junk"] = trees.score(np.array([s[1] for s in shapes])) if trees and shapes else 0.0
        return out

    seen = docs.withColumn("_shape", judge("text")).withColumns({c: F.col("_shape")[c] for c in COUNTS})
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (seen.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("_shape")["junk"] <= 0)).drop("_shape"))


def apply_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The counts and verdict for every document."""
    docs = read(spark, sf_dir, "documents").select("doc_id", "text")
    trees = learn_rules(docs, read(spark, sf_dir, "labels"))
    return judge_quality(docs, trees).select("doc_id", *COUNTS, "base_failed", "kept")
