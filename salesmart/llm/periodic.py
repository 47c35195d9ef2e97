"""Stretches of a text that repeat with a fixed period, and texts without the repetitions.

A run is a stretch of words in which every word equals the one a period before it. Its last two
periods form a square, two equal halves that the next word breaks off. In the text's suffix
array the halves start suffixes that share exactly one half, so they lie in one LCP interval
whose depth is the period, on either side of a boundary of that depth. For each boundary only
the suffixes of its smaller side are looked up, by asking the inverse suffix array whether the
suffix one depth before or after lies on the other side. The squares found are then moved left
word by word as far as the period holds, and squares of one run are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import text_batches

SHORTEST = 24
REPEATS = 3
#: Suffixes looked up at a time, to bound memory on very long texts.
LOOKUPS = 4_000_000
RESULT = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


def _repeats_passage(codes: np.ndarray, width: int) -> bool:
    """Whether some ``width`` words in a row occur twice. Never misses any; may say yes in error."""
    if codes.size <= width:
        return False
    mixed, span = codes.astype(np.uint64), 1
    while span < width:
        step = min(span, width - span)
        later = mixed[step:]
        mixed = mixed[:-step] * np.uint64(0x9E3779B97F4A7C15) + (later ^ (later >> np.uint64(29)))
        span += step
    mixed.sort()
    return bool((mixed[1:] == mixed[:-1]).any())


def suffix_array(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes in order, the place of each in that order, and the words that neighbours share."""
    size = codes.size
    rank = np.unique(codes, return_inverse=True)[1].astype(np.int64)
    levels, span = [], 1
    while True:
        levels.append((span, np.append(rank, -1).astype(np.int32)))
        following = np.zeros(size, np.int64)
        following[:-span] = rank[span:] + 1
        key = rank * (size + 1) + following
        order = np.argsort(key)
        key = key[order]
        rank = np.empty(size, np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])])
        if rank[order[-1]] == size - 1:
            break
        span *= 2
    first, second = order[:-1].copy(), order[1:].copy()
    for span, ranks in reversed(levels):
        same = span * (ranks[first] == ranks[second])
        first += same
        second += same
    return order, rank, first - order[:-1]


def _sides(shared: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """For each boundary between neighbours, how far the suffixes reach that share as much as they."""
    left, right = [0] * len(shared), [len(shared)] * len(shared)
    waiting: list[int] = []
    for at, depth in enumerate(shared):
        start = at
        while waiting and shared[waiting[-1]] >= depth:
            closed = waiting.pop()
            right[closed] = at
            start = left[closed]
        left[at] = start
        waiting.append(at)
    return np.array(left), np.array(right)


def _squares(codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Starts and periods of the squares that end a run of three periods or more."""
    order, rank, shared = suffix_array(codes)
    left, right = _sides(shared.tolist())
    at = np.flatnonzero((shared > 0) & (shared * REPEATS <= codes.size))
    depth, left, right = shared[at], left[at], right[at]
    on_left = at - left + 1 <= right - at
    begin = np.where(on_left, left, at + 1)
    count = np.where(on_left, at - left + 1, right - at)
    other_from, other_to = np.where(on_left, at + 1, left), np.where(on_left, right, at)
    ends = np.cumsum(count)
    cuts = np.searchsorted(ends, np.arange(LOOKUPS, ends[-1], LOOKUPS)) if at.size else []
    for node in np.split(np.arange(at.size), cuts):
        each = np.repeat(node, count[node])
        within = np.arange(each.size) - np.repeat(np.cumsum(count[node]) - count[node], count[node])
        suffix, period = order[begin[each] + within], depth[each]
        for partner, start in ((suffix + period, suffix), (suffix - period, suffix - period)):
            # a third period must lie before the square
            fits = (partner < codes.size) & (start >= period)
            partner, begins, step, owner = partner[fits], start[fits], period[fits], each[fits]
            place = rank[partner]
            found = (other_from[owner] <= place) & (place <= other_to[owner])
            found &= (codes[begins - 1] == codes[begins - 1 + step]) & (codes[begins - step] == codes[begins])
            yield begins[found], step[found]


def _first_word(codes: np.ndarray, at: int, period: int) -> int:
    """Where the run starts that holds the square at ``at``."""
    block = 32
    while at > 0:
        low = max(0, at - block)
        differ = np.flatnonzero(codes[low:at] != codes[low + period:at + period])
        if differ.size:
            return low + int(differ[-1]) + 1
        at, block = low, 2 * block
    return 0


def runs_of(codes: np.ndarray, shortest: int = SHORTEST) -> list[tuple[int, int, int]]:
    """All runs of at least ``shortest`` words and three periods: (start, length, period), in order."""
    # the part of a run before its last period and the part after its first are equal
    if codes.size < shortest or not _repeats_passage(codes, shortest - shortest // REPEATS):
        return []
    found = list(_squares(codes))
    starts = np.concatenate([s for s, _ in found])
    periods = np.concatenate([p for _, p in found])
    by_end = np.lexsort((periods, starts + 2 * periods))
    runs, last_end, reached = [], -1, 0
    for at, period in zip(starts[by_end].tolist(), periods[by_end].tolist(), strict=True):
        end = at + 2 * period
        if end == last_end and at >= reached:
            continue  # inside the run found before, whose period divides this one
        last_end, reached = end, _first_word(codes, at, period)
        if end - reached >= max(shortest, REPEATS * period):
            runs.append((reached, end - reached, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _collapse(text: str, shortest: int) -> tuple[list[tuple[int, int, int]], str]:
    words = text.encode().split()
    codes = np.fromiter(map(hash, words), np.int64, len(words))
    runs = []
    if len(words) >= shortest and _repeats_passage(codes, shortest - shortest // REPEATS):
        numbers: dict[bytes, int] = {}
        runs = runs_of(np.array([numbers.setdefault(w, len(numbers)) for w in words]), shortest)
    if runs:
        change = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            change[start + period] += 1
            change[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
    return runs, b" ".join(words).decode()


def find_runs(df: DataFrame, text: str = "text", shortest: int = SHORTEST) -> DataFrame:
    """Add the periodic runs of each text and the text without its repetitions.

    Words are what ASCII white space separates. ``runs`` lists every run of at least
    ``shortest`` words and three periods that no neighbouring word extends, by start and period;
    places count words from 0. ``collapsed`` holds the words outside runs and the first period of
    each run, joined by single spaces. Columns of these names in ``df`` are replaced, others stay.

    Null and empty texts have no runs and collapse to an empty text. Each row is judged by itself,
    so repeated rows get equal results, and an empty table stays empty. Texts are taken whole; a
    text of n words needs time in the order of n log n, and memory for some hundred bytes a word.
    """
    text_batches(df.sparkSession)

    @F.pandas_udf(RESULT)
    def search(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([_collapse(t or "", shortest) for t in batch], columns=["runs", "collapsed"])

    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() not in ("runs", "collapsed")]
    found = df.select(*kept, search(F.col(text)).alias("_found"))
    return found.select(*kept, "_found.runs", "_found.collapsed")


def _strongest(runs: Column) -> Column:
    """The run with most periods; of equal ones the first."""
    none = F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>")
    return F.reduce(runs, none, lambda best, run: F.when(
        best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best))


def summarise_runs(df: DataFrame) -> DataFrame:
    """One row per document: number of runs, the strongest run, and digests of all runs and the collapsed text."""
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    found = find_runs(df.select("doc_id", "text")).withColumn("best", _strongest(F.col("runs")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", F.transform(lines, lambda line: F.concat(line, F.lit("\n")))).cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
