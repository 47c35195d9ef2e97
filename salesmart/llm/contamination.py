"""Benchmark items found in documents, also when they were slightly edited.

An item may differ from a passage by a number of edits in proportion to its length. It is split
into one piece more than that number, so at least one piece occurs in the passage unchanged.
Exact hits of pieces are found in one pass over each text; around a hit, the bit-parallel
algorithm by Myers measures the true edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.common import read, text_batches

EDIT_SHARE = 0.04
# characters of benchmark items that one pass over the documents looks for
BLOCK_CHARS = 8_000_000


def plain(text: str | None) -> str:
    """Lower case, with one space between words: the form in which texts are compared."""
    return " ".join((text or "").lower().split())


def split_item(text: str, budget: int) -> list[tuple[int, str]]:
    """``budget`` + 1 pieces of nearly equal length, with their places."""
    cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
    return [(a, text[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


def closest_end(pattern: str, window: str, budget: int) -> tuple[int, int] | None:
    """Least edit distance between ``pattern`` and any part of ``window``, and where it ends.

    None if it exceeds ``budget``. One machine-word step per character serves the whole
    column of the distance matrix; Python's integers make the word as wide as the pattern.
    """
    places: dict[str, int] = {}
    for i, c in enumerate(pattern):
        places[c] = places.get(c, 0) | 1 << i
    full, last = (1 << len(pattern)) - 1, 1 << len(pattern) - 1
    up, down, distance, best = full, 0, len(pattern), None
    for end, c in enumerate(window, 1):
        match = places.get(c, 0)
        diagonal = ((match & up) + up ^ up) | match | down
        more, less = down | ~(diagonal | up) & full, up & diagonal
        distance += bool(more & last) - bool(less & last)
        more, less = more << 1 & full, less << 1 & full
        up, down = less | ~(diagonal | more) & full, more & diagonal
        if distance <= budget and (best is None or distance < best[0]):
            best = distance, end
    return best


def inside_word(text: str, start: int, stop: int) -> bool:
    """Whether the word at either end of a stretch goes on beyond it."""
    return text[start - 1:start].isalnum() and text[start].isalnum() or text[stop:stop + 1].isalnum() and text[stop - 1].isalnum()


def find_in_text(text: str, search: ahocorasick.Automaton, items: dict[int, tuple[str, int]]) -> list[tuple[int, int, int, int]]:
    """``(item, distance, start, stop)`` of each item in a plain text, at its best place there."""
    found: dict[int, tuple[int, int, int]] = {}
    tried: dict[int, int] = {}
    for end, (length, uses) in search.iter(text):
        for item, place in uses:
            pattern, budget = items[item]
            start = max(0, end + 1 - length - place - budget)
            # one window serves all pieces of a passage
            if found.get(item, (1,))[0] == 0 or start <= tried.get(item, -1):
                continue
            stop = start + len(pattern) + 3 * budget + 1
            best = closest_end(pattern, text[start:stop], budget)
            if best and not budget and inside_word(text, start + best[1] - len(pattern), start + best[1]):
                continue  # so short an item counts as whole words only
            if best:
                tried[item] = start + budget
                if item not in found or best[0] < found[item][0]:
                    found[item] = best[0], max(0, start + best[1] - len(pattern)), start + best[1]
    return [(item, *where) for item, where in sorted(found.items())]


def find_items(docs: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE) -> DataFrame:
    """Benchmark items in the texts of ``docs``.

    Returns every row of ``docs`` with the new column ``leaks``: an array of the items found,
    each with ``item_id``, edit ``distance`` and the ``start`` and ``stop`` of its best place in
    the text in plain form. It is empty for null and empty texts and texts without an item; items
    without text are never found, and repeated rows and items count once each. The benchmark is
    read in blocks of bounded size, each searched for in its own pass.
    """
    text_batches(docs.sparkSession)
    known = (benchmark.where("item_id is not null and trim(text) <> ''").select("item_id", "text").distinct()
             .orderBy("item_id", "text"))
    blocks: list[list[tuple[int, str]]] = [[]]
    filled = 0
    for row in known.toLocalIterator():
        text = plain(row["text"])
        if filled + len(text) > BLOCK_CHARS and blocks[-1]:
            blocks.append([])
            filled = 0
        if text:
            blocks[-1].append((row["item_id"], text))
            filled += len(text)

    kind = "array<struct<item_id:long,distance:int,start:int,stop:int>>"
    out = docs.withColumn("leaks", F.array().cast(kind))
    for block in blocks:
        if block:
            out = out.withColumn("leaks", F.concat("leaks", searcher(block, edit_share, kind)("text")))
    return out


def searcher(block: list[tuple[int, str]], edit_share: float, kind: str):
    """A column function that finds the items of one block."""
    @F.pandas_udf(kind)
    def search(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        items = {i: (text, int(len(text) * edit_share)) for i, (_, text) in enumerate(block)}
        uses: dict[str, list[tuple[int, int]]] = {}
        for i, (text, budget) in items.items():
            for place, piece in split_item(text, budget):
                uses.setdefault(piece, []).append((i, place))
        automaton = ahocorasick.Automaton()
        for piece, where in uses.items():
            automaton.add_word(piece, (len(piece), where))
        automaton.make_automaton()
        for batch in texts:
            yield pd.Series([[{"item_id": block[i][0], "distance": d, "start": a, "stop": b}
                              for i, d, a, b in find_in_text(plain(text), automaton, items)] for text in batch], dtype=object)
    return search


def leaked_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that holds benchmark items, one row for each item in it."""
    docs = read(spark, sf_dir, "documents").select("doc_id", "text")
    found = find_items(docs, read(spark, sf_dir, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
