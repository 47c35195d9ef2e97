"""Packing tokenised documents into training sequences with little padding.

A document is cut into full sequences and one remainder. The remainders are packed by the
cutting-stock method: a linear program chooses how often to use each pattern (a set of lengths
that fits one sequence), new patterns are priced by a knapsack over the program's dual values,
and the solution is rounded. The program sees only how many remainders have each length, so it
costs the same for any corpus; ranked remainders then take the places of the patterns.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.common import number_rows, read, stored, text_batches

SEQUENCE = 1024
GRAIN = 2
BUCKET_ROWS = 20_000
# how the public byte-level vocabulary splits a text before merging bytes
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# the one token that the vocabulary adds to the merged ones; it is also recognised inside a text
SPECIAL = {"<|endoftext|>": 50256}

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def load_encoding(folder: str) -> tiktoken.Encoding:
    """The 50k byte-level vocabulary with its added token."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)


class Encoder:
    """Token ids of whole texts.

    The split pattern runs out of stack on about a million blanks in a row; the slower encoder
    with the same vocabulary and ids takes such texts.
    """

    def __init__(self, folder: str):
        self.folder = folder
        self.fast = load_encoding(folder)
        self.slow: tokenizers.Tokenizer | None = None

    def __call__(self, text: str) -> list[int]:
        try:
            return self.fast.encode(text, allowed_special="all")
        except ValueError:
            self.slow = self.slow or tokenizers.Tokenizer.from_file(os.path.join(self.folder, "byte_bpe_50k.json"))
            return self.slow.encode(text, add_special_tokens=False).ids


def cut_documents(docs: DataFrame, tokenizer_dir: str, sequence: int = SEQUENCE, keep_ids: bool = False) -> DataFrame:
    """Tokenise each text, end it with id 0 and cut it into pieces of at most ``sequence`` ids.

    With ``keep_ids`` a piece carries its ids, as little-endian unsigned 32-bit numbers.
    """
    text_batches(docs.sparkSession)
    ids_type = [pa.field("ids", pa.binary())] if keep_ids else []
    out = pa.schema([(n, pa.int64()) for n in ("doc_id", "start", "length", "ids_crc32", "doc_tokens")] + ids_type)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = Encoder(tokenizer_dir)
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.array([*encode(text.as_py() or ""), 0], dtype="<u4")
                for start in range(0, len(ids), sequence):
                    piece = ids[start:start + sequence].tobytes()
                    rows.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), len(ids), piece)[:len(out)])
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), out, strict=True)]
                                             if rows else [pa.array([], f.type) for f in out], schema=out)

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES + (", ids binary" if keep_ids else ""))


def price_pattern(values: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of ``sizes`` that fits ``capacity`` (unbounded knapsack)."""
    best = np.zeros(capacity + 1)
    taken = np.full(capacity + 1, -1)
    for room in range(int(sizes.min()), capacity + 1):
        fits = sizes <= room
        gains = np.where(fits, best[np.maximum(room - sizes, 0)] + values, -1.0)
        i = int(gains.argmax())
        best[room] = best[room - 1]
        if gains[i] > best[room]:
            best[room], taken[room] = gains[i], i
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if taken[room] < 0:
            room -= 1
        else:
            pattern[taken[room]] += 1
            room -= int(sizes[taken[room]])
    return float(best[capacity]), pattern


def fill_sequence(left: np.ndarray, sizes: np.ndarray, capacity: int) -> np.ndarray:
    """A pattern of the largest sizes that are left and still fit; ``sizes`` fall."""
    pattern, room = np.zeros(len(sizes)), capacity
    for i in np.nonzero(left > 0)[0]:
        pattern[i] = min(max(1, left[i] // 1), room // sizes[i])
        room -= int(pattern[i]) * sizes[i]
    return pattern


def first_patterns(demand: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """A feasible start for the linear program: as many patterns as sizes, their use and their order.

    Each pattern is used until one of its sizes runs out, and later patterns do without that
    size, so the patterns are linearly independent.
    """
    left, open_sizes = demand.astype(float), np.ones(len(sizes), dtype=bool)
    basis, used, order = np.zeros((len(sizes), len(sizes))), np.zeros(len(sizes)), []
    while open_sizes.any():
        pattern = fill_sequence(np.where(open_sizes, left, 0), sizes, capacity)
        held = pattern > 0
        if not held.any():  # ran out together with another size
            for i in np.nonzero(open_sizes)[0]:
                basis[i, i] = 1
                order.append(int(i))
            break
        ratio = np.where(held, left / np.where(held, pattern, 1), np.inf)
        out = int(ratio.argmin())
        basis[:, out], used[out] = pattern, ratio[out]
        order.append(out)
        left = left - ratio[out] * pattern
        left[left < 1e-9] = 0
        open_sizes[out] = False
        left[out] = 0
    return basis, used, order


def product(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    return np.einsum("ij,j->i", matrix, vector)


def enter(inverse: np.ndarray, column: np.ndarray, row: int) -> np.ndarray:
    """The basis inverse after a pattern, given in terms of the basis, takes the place ``row``."""
    pivot = inverse[row] / column[row]
    inverse = inverse - column[:, None] * pivot
    inverse[row] = pivot
    return inverse


def solve_patterns(demand: np.ndarray, sizes: np.ndarray, capacity: int, gap: float = 5e-4) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (columns) and how often the linear program uses each, by column generation.

    Stops when the solution is within ``gap`` of the best lower bound that dual values proved.
    """
    basis, used, order = first_patterns(demand, sizes, capacity)
    inverse = np.eye(len(sizes))
    for j in reversed(order):  # later patterns lack the sizes of earlier ones, so no pivot is zero
        inverse = enter(inverse, product(inverse, basis[:, j]), j)
    bound = demand @ sizes / capacity
    while used.sum() > bound * (1 + gap):
        duals = inverse.sum(axis=0)
        worth, pattern = price_pattern(np.maximum(duals, 0), sizes, capacity)
        if worth <= 1 + 1e-9:
            break
        bound = max(bound, np.maximum(duals, 0) @ demand / worth)
        column = product(inverse, pattern)
        ratio = np.where(column > 1e-9, used / np.where(column > 1e-9, column, 1), np.inf)
        out = int(ratio.argmin())
        used = np.maximum(used - ratio[out] * column, 0) + ratio[out] * (np.arange(len(used)) == out)
        basis[:, out] = pattern
        inverse = enter(inverse, column, out)
    return basis, used


def plan_sequences(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Where the remainders of each size go: rows ``(size, first, copies, sequence, repeats)``.

    The remainders of a size with ranks from ``first`` on fill ``repeats`` sequences, from
    number ``sequence`` on, with ``copies`` of them in each.
    """
    sizes = np.array(sorted(counts, reverse=True), dtype=np.int64)
    left = np.array([counts[s] for s in sizes], dtype=np.int64)
    chosen: list[tuple[np.ndarray, int]] = []
    if len(sizes):
        patterns, used = solve_patterns(left.astype(float), sizes, capacity)
        for j in np.argsort(-used, kind="stable"):
            pattern = patterns[:, j].astype(np.int64)
            held = pattern > 0
            times = int(min(np.floor(used[j] + 1e-6), (left[held] // pattern[held]).min()))
            if times > 0:
                chosen.append((pattern, times))
                left -= times * pattern
    while left.any():  # what rounding left over: fill sequences with the longest that still fit
        pattern = fill_sequence(left, sizes, capacity).astype(np.int64)
        held = pattern > 0
        times = int((left[held] // pattern[held]).min())
        chosen.append((pattern, times))
        left -= times * pattern
    rows, first, sequence = [], np.zeros(len(sizes), dtype=np.int64), 0
    for pattern, times in chosen:
        for i in np.nonzero(pattern)[0]:
            rows.append((int(sizes[i]), int(first[i]), int(pattern[i]), sequence, times))
            first[i] += pattern[i] * times
        sequence += times
    return pd.DataFrame(rows, columns=["size", "first", "copies", "sequence", "repeats"])


def pack_pieces(pieces: DataFrame, sequence: int = SEQUENCE, grain: int = GRAIN) -> DataFrame:
    """Give each piece its ``sequence_id`` and ``offset``.

    ``pieces`` is a stored table with ``doc_id``, ``start`` and ``length``. Full pieces take a
    sequence each. For the others the linear program works on lengths rounded up to ``grain``.
    """
    size = (F.ceil(F.col("length") / grain)).cast("int")
    rest = pieces.where(F.col("length") < sequence).withColumn("size", size)
    counts = {r["size"]: r["count"] for r in rest.groupBy("size").count().collect()}
    plan = plan_sequences(counts, sequence // grain)
    whole = pieces.where(F.col("length") == sequence)
    shared = int((plan["sequence"] + plan["repeats"]).max()) if len(plan) else 0
    by_size = {s: g.sort_values("first") for s, g in plan.groupby("size")}

    @F.pandas_udf("long")
    def place(sizes: pd.Series, ranks: pd.Series) -> pd.Series:
        out = np.zeros(len(sizes), dtype=np.int64)
        for s, at in sizes.groupby(sizes).groups.items():
            known, rank = by_size[s], ranks[at].to_numpy()
            row = np.searchsorted(known["first"].to_numpy(), rank, side="right") - 1
            inner = (rank - known["first"].to_numpy()[row]) // known["copies"].to_numpy()[row]
            out[sizes.index.get_indexer(at)] = known["sequence"].to_numpy()[row] + inner
        return pd.Series(out)

    def ranked(df: DataFrame, group: str, total: int) -> DataFrame:
        parts = max(1, total // BUCKET_ROWS)
        order = [F.col("doc_id"), F.col("start"), F.col("length"), F.col("ids_crc32")]
        return number_rows(df.withColumn("part", F.pmod(F.xxhash64(*order), F.lit(parts))), [group], "part", order, "rank")

    filled = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start", "rank")
    mixed = (ranked(rest, "size", sum(counts.values()))
             .withColumn("sequence_id", place("size", "rank"))
             .withColumn("offset", F.sum("length").over(filled) - F.col("length")))
    full = (ranked(whole.withColumn("size", F.lit(0)), "size", whole.count())
            .withColumn("sequence_id", F.col("rank") + shared)
            .withColumn("offset", F.lit(0).cast("long")))
    columns = [*pieces.columns, "sequence_id", "offset"]
    return mixed.select(columns).unionByName(full.select(columns))


def pack(docs: DataFrame, tokenizer_dir: str | None = None, sequence: int = SEQUENCE, keep_ids: bool = False) -> DataFrame:
    """Pack the texts of ``docs`` into sequences of at most ``sequence`` ids.

    Returns one row per piece: ``doc_id``, ``start`` (ids of the document before it),
    ``length``, ``ids_crc32``, ``doc_tokens``, the piece's ``ids`` if asked for, and its place
    (``sequence_id``, ``offset``). A null or empty text is its end token alone; repeated rows
    and ids are packed each on their own; an empty table gives no rows; other columns are ignored.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_pieces(stored(cut_documents(docs, folder, sequence, keep_ids), "token-pieces"), sequence)


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack(read(spark, sf_dir, "documents"))
