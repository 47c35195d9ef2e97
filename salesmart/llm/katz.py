"""Katz back-off language model over words, trained and applied to a whole corpus.

The probability of a word after another is its discounted share of what followed that word, or,
for a pair without an entry, the word's own probability times the back-off weight that makes all
probabilities after that word sum to one. Discounts follow Good and Turing.

Every word and every pair of the training texts has its exact count, in tables that grow with
them. The most frequent words, up to ``1 / ENTRY_SHARE`` of them, and as many of the most frequent
pairs of such words are also held in memory, which answers most lookups and keeps hot keys out of
the joins. What is held where changes no score.

Pairs are numbered, and their tables lie in parts: ranges of these numbers with about
``PART_TOKENS`` training tokens each. A part is a few rows of packed columns, so that counting and
looking up pairs shuffles and joins parts instead of single pairs.

The score of a text is a sum over its tokens, each of which is a word once and a history once, and
over its pairs with an entry, each of which adds what it gains over backing off.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.common import passing_folder, read, stored_at, text_batches
from salesmart.session import new_run_folder

ENTRY_SHARE = 3e-6
TURING_COUNTS = 5
ADDED = 0.1
# distinct words or pairs that a task gathers before it hands them on
HELD = 400_000
PART_TOKENS = 500_000
# rows that go through one Arrow batch: whole parts, and single words or pairs
PART_BATCH_ROWS = 1
WORD_BATCH_ROWS = 100_000
# settings under which tables between two steps are written
SPARING = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true", "spark.sql.parquet.compression.codec": "zstd"}
END = b""


def word_key(word: bytes) -> int:
    """A negative number for a word; numbers from 0 on are the places of frequent words."""
    return -(xxhash.xxh3_64_intdigest(word) >> 1) - 1


def pair_keys(history: np.ndarray, word: np.ndarray, frequent: int) -> np.ndarray:
    """Numbers of word pairs: from 0 on for two frequent words, else negative."""
    pairs = history * frequent + word
    rare = (history < 0) | (word < 0)
    mixed = (history[rare].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) ^ word[rare].astype(np.uint64)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xC2B2AE3D27D4EB4F)
    pairs[rare] = ((mixed ^ (mixed >> np.uint64(29))) | np.uint64(1 << 63)).view(np.int64)
    return pairs


class Numbers(dict):
    """Numbers of words, in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def token_keys(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the distinct tokens, which of them each token is, and the texts' lengths.

    The tokens of all texts stand in a row, each text closed by the end token.
    """
    numbers, flat, sizes = Numbers(), [np.zeros(0, np.int64)], []
    for text in texts:
        words = (text or "").encode().lower().split()
        words.append(END)
        sizes.append(len(words))
        flat.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
    return np.fromiter(map(word_key, numbers), np.int64, len(numbers)), np.concatenate(flat), np.array(sizes, dtype=np.int64)


def gathered(parts: Iterator[tuple[np.ndarray, ...]], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Distinct keys with their counts, summed up within a task as far as memory allows.

    A part holds keys and the columns called ``names``, which are the same wherever the key is.
    """
    held, size = [], 0
    for key, *columns in parts:
        _, first, n = np.unique(key, return_index=True, return_counts=True)
        held.append([n, key[first], *(c[first] for c in columns)])
        size += len(n)
        if size > HELD:
            yield summed(held, names)
            held, size = [], 0
    if held:
        yield summed(held, names)


def summed(held: list[list[np.ndarray]], names: list[str]) -> pa.RecordBatch:
    n, key, *columns = map(np.concatenate, zip(*held, strict=True))
    _, first, at = np.unique(key, return_index=True, return_inverse=True)
    counts = np.bincount(at, n, len(first)).astype(np.int64)
    return pa.RecordBatch.from_arrays([*(pa.array(c[first]) for c in columns), pa.array(counts)], names=[*names, "n"])


def discounts(count_of_counts: dict[int, int]) -> np.ndarray:
    """Factors for the counts 1 to ``TURING_COUNTS``, by the Good-Turing estimate.

    Higher counts are seldom common enough for it in word statistics: the largest threshold is taken
    up to which every count is discounted, and counts above it stay whole. Without any, all do.
    """
    for top in range(TURING_COUNTS, 0, -1):
        n = [0, *(count_of_counts.get(r, 0) for r in range(1, top + 2))]
        rest = (top + 1) * n[-1] / n[1] if min(n[1:]) else 1
        if rest < 1:
            factors = [((r + 1) * n[r + 1] / (r * n[r]) - rest) / (1 - rest) for r in range(1, top + 1)]
            if min(factors) > 0 and max(factors) <= 1:
                return np.array(factors + [1.0] * (TURING_COUNTS - top))
    return np.ones(TURING_COUNTS)


def discounted(n: Column, factors: np.ndarray) -> Column:
    low = F.element_at(F.array(*map(F.lit, factors.tolist())), F.least(n, F.lit(TURING_COUNTS)).cast("int"))
    return n * F.when(n <= TURING_COUNTS, low).otherwise(1.0)


@dataclass
class Katz:
    """Frequent words (``keys`` rise) and pairs of their places, with logarithms to base 10.

    ``weight`` is what a history adds to the gain of its pairs; ``bounds`` are those of the parts.
    """

    tokens: int
    vocabulary: int
    unseen: float
    keys: np.ndarray
    counts: np.ndarray
    word_score: np.ndarray
    backoff: np.ndarray
    pairs: np.ndarray
    pair_gain: np.ndarray
    weight: np.ndarray
    bounds: np.ndarray

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Places of words among the frequent ones; all others keep their keys."""
        if not len(self.keys):
            return keys
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, at, keys)

    def histories(self, places: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The place of the token before each token; a text starts after an end token."""
        before = np.roll(places, 1)
        before[np.cumsum(sizes) - sizes] = self.places(np.array([word_key(END)]))[0]
        return before

    def gains(self, pairs: np.ndarray) -> np.ndarray:
        """What pairs in memory gain over backing off; not a number for all others."""
        if not len(self.pairs):
            return np.full(len(pairs), np.nan)
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.pair_gain[at], np.nan)

    def score(self, places: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Log-probability of each token after its predecessor, as far as memory tells."""
        gain = self.gains(pair_keys(before, places, len(self.keys)))
        return held(self.backoff, before) + held(self.word_score, places) + np.nan_to_num(gain)


def held(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The values at the places of frequent words; 0 for all other words."""
    found = np.zeros(len(places))
    found[places >= 0] = values[places[places >= 0]]
    return found


def totals(to: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sums of the values with the same number in ``to``; also without any, they are no integers."""
    return np.bincount(to, values, size).astype(np.float64)


def settled(df: DataFrame, path: str) -> DataFrame:
    """``df`` stored for later steps; what it shuffled leaves the disks as soon as it is written."""
    conf = df.sparkSession.conf
    before = {key: conf.get(key) for key in SPARING}
    try:
        for key, value in SPARING.items():
            conf.set(key, value)
        return stored_at(df, path)
    finally:
        for key, value in before.items():
            conf.set(key, value)


def part_bounds(counts: np.ndarray, rare: int) -> np.ndarray:
    """Where the parts of all pairs begin, but for the first.

    ``counts`` are those of the frequent words, ``rare`` the tokens that are none. Pairs of frequent words
    are numbered by history, whose counts tell where equal shares of the tokens end, also within one
    history; the numbers of all other pairs are spread evenly below 0.
    """
    upto = np.concatenate([[0], np.cumsum(counts)])
    ends = np.interp(np.arange(PART_TOKENS, upto[-1], PART_TOKENS), upto, np.arange(len(upto)))
    below = 2 * rare // PART_TOKENS + 1
    return np.array([*(-(i * 2**63 // below) for i in reversed(range(below))), *(int(e * len(counts)) for e in ends)], np.int64)


def dealt(pair: np.ndarray, columns: dict[str, np.ndarray], bounds: np.ndarray) -> pa.RecordBatch:
    """A row for each part with the packed ``columns`` of its pairs; ``pair`` rises."""
    cuts = np.concatenate([[0], np.searchsorted(pair, bounds), [len(pair)]])
    parts = np.nonzero(np.diff(cuts))[0]
    return pa.RecordBatch.from_pydict({"part": pa.array(parts, pa.int32()), **{
        name: pa.array([values[cuts[p]:cuts[p + 1]].tobytes() for p in parts], pa.binary()) for name, values in columns.items()}})


def opened(rows: pa.RecordBatch | pa.Table, name: str, kind: type = np.int64) -> np.ndarray:
    """The values of a packed column, row after row."""
    return np.frombuffer(b"".join(rows.column(name).to_pylist()), kind)


def filled(rows: DataFrame, by: str, words: DataFrame) -> DataFrame:
    """``rows`` with the figure of ``words`` for the rare words in ``by``; frequent ones have it from memory."""
    figure = next(c for c in words.columns if c != "place")
    rare = rows.where(F.col(by) < 0).drop(figure).join(words.where("place < 0").withColumnRenamed("place", by), by)
    return rows.where(F.col(by) >= 0).unionByName(rare)


def most_frequent(sizes: dict[int, int], share: float) -> int:
    """The least count whose words or pairs, with all more frequent ones, are few enough for memory."""
    floor, room = max(sizes, default=0) + 1, 1 / share if share else float("inf")
    for n in sorted(sizes, reverse=True):
        room -= sizes[n]
        if room < 0:
            break
        floor = n
    return floor


def train(texts: DataFrame, share: float = ENTRY_SHARE) -> tuple[Katz, tuple[DataFrame, DataFrame]]:
    """The model of a column of texts, and its tables of all words and of the pairs not in memory.

    ``share`` decides only how much is held in memory; with 0 that is everything.
    """
    spark = texts.sparkSession
    text_batches(spark)

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (token_keys(b.column(0).to_pylist()) for b in batches)
        return gathered(((keys[at], keys[at]) for keys, at, _ in found), ["key"])

    counted = texts.mapInArrow(words, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    table = settled(counted, new_run_folder(spark, "word-counts"))
    low = {r["n"]: r["count"] for r in table.groupBy("n").count().collect()}
    total, vocabulary = sum(n * words for n, words in low.items()), sum(low.values())
    factors = discounts(low)
    taken = sum(r * low.get(r, 0) * (1 - factors[r - 1]) for r in range(1, TURING_COUNTS + 1))
    # without singletons to judge by, an unseen word counts like one that was seen once
    unseen = taken / total if taken else 1 / (total + 1)
    shrink = (1 - unseen) / (1 - taken / total) if total else 1.0
    chance = discounted(F.col("n"), factors) * (shrink / max(total, 1))
    text_batches(spark, WORD_BATCH_ROWS)
    frequent = table.where(F.col("n") >= most_frequent(low, share)).select("key", "n", F.log10(chance).alias("score")).toArrow().sort_by("key")
    keys, counts, scores = (frequent.column(c).to_numpy() for c in ("key", "n", "score"))
    places = len(keys)
    text_batches(spark)
    bounds = part_bounds(counts, total - int(counts.sum()))
    nothing = np.zeros(0)
    model = Katz(total, vocabulary, unseen, keys, counts, scores, nothing, nothing.astype(np.int64), nothing, nothing, bounds)
    sent = spark.sparkContext.broadcast(model)

    def in_order(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        keys, at, sizes = token_keys(batch.column(0).to_pylist())
        found = sent.value.places(keys)[at]
        before = sent.value.histories(found, sizes)
        return pair_keys(before, found, places), before, found

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in gathered(map(in_order, batches), ["history", "word"]):
            columns = {c: some.column(c).to_numpy() for c in ("history", "word", "n")}
            yield dealt(pair_keys(columns["history"], columns["word"], places), columns, bounds)

    def merged(part: pa.Table) -> pa.Table:
        history, word, n = (opened(part, c) for c in ("history", "word", "n"))
        _, first, at = np.unique(pair_keys(history, word, places), return_index=True, return_inverse=True)
        columns = {"history": history[first], "word": word[first], "n": np.bincount(at, n, len(first)).astype(np.int64)}
        return pa.table({"part": part.column("part")[:1], **{c: pa.array([x.tobytes()], pa.binary()) for c, x in columns.items()}})

    def sizes_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*map(pa.array, np.unique(opened(batch, "n"), return_counts=True))], names=["n", "pairs"])

    with passing_folder(spark, "pair-counts") as folder:
        packed = "part int, history binary, word binary, n binary"
        seen = settled(texts.mapInArrow(pairs, packed).groupBy("part").applyInArrow(merged, packed), folder)
        text_batches(spark, PART_BATCH_ROWS)
        sizes = {r["n"]: r["pairs"] for r in
                 seen.mapInArrow(sizes_of, "n long, pairs long").groupBy("n").agg(F.sum("pairs").alias("pairs")).collect()}
        pair_factors = discounts(sizes)

        def own(n: np.ndarray) -> np.ndarray:
            return n * np.where(n <= TURING_COUNTS, pair_factors[np.minimum(n, TURING_COUNTS) - 1], 1.0)

        def columns_of(batch: pa.RecordBatch, within: bool) -> list[np.ndarray]:
            """Pairs of two frequent words or, if not ``within``, all others."""
            columns = [opened(batch, c) for c in ("history", "word", "n")]
            chosen = ((columns[0] >= 0) & (columns[1] >= 0)) == within
            return [c[chosen] for c in columns]

        def followers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                history, word, n = columns_of(batch, True)
                at, to = np.unique(history, return_inverse=True)
                yield pa.RecordBatch.from_pydict({"history": at, "used": totals(to, own(n), len(at)),
                                                  "chance": totals(to, 10 ** sent.value.word_score[word], len(at))})

        def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                history, word, n = columns_of(batch, False)
                yield pa.RecordBatch.from_pydict({"history": history, "word": word, "used": own(n),
                                                  "chance": 10 ** held(sent.value.word_score, word)})

        def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.RecordBatch.from_arrays([pa.array(sent.value.places(batch.column(0).to_numpy())), *batch.columns],
                                                 names=["place", "key", "times", "chance"])

        with_rare = seen.mapInArrow(others, "history long, word long, used double, chance double")
        follow = seen.mapInArrow(followers, "history long, used double, chance double")
        text_batches(spark, WORD_BATCH_ROWS)
        # every token is a history once: an end token is one for the next text
        every = table.select("key", "n", chance.alias("chance")).mapInArrow(placed, "place long, key long, times long, chance double")
        after = (filled(with_rare, "word", every.select("place", "chance")).select(follow.columns).unionByName(follow)
                 .groupBy("history").agg(F.sum("used").alias("used"), F.sum("chance").alias("known")).withColumnRenamed("history", "place"))
        used = F.col("used") / F.col("times")
        # a word whose followers all have entries without discount still leaves a little to others
        trim = F.when(used > 1 - 1e-6, (1 - 1e-6) / used).otherwise(1.0)
        backoff = F.log10((1 - used * trim) / F.greatest(1 - F.col("known"), F.lit(1e-12)))
        weight = F.log10(trim / F.col("times")) - backoff
        every = settled(every.join(after, "place").select("place", "key", F.col("times").alias("n"), "chance", backoff.alias("backoff"),
                                                          weight.alias("weight")), new_run_folder(spark, "word-scores"))
        weights = every.where("place >= 0").select("place", "backoff", "weight").toArrow()
        at = weights.column("place").to_numpy()
        model.backoff, model.weight = np.zeros(places), np.zeros(places)
        model.backoff[at], model.weight[at] = weights.column("backoff").to_numpy(), weights.column("weight").to_numpy()
        sent.destroy()
        sent = spark.sparkContext.broadcast(model)
        floor = most_frequent(sizes, share)

        def gains(batch: pa.RecordBatch, in_memory: bool) -> tuple[np.ndarray, np.ndarray]:
            history, word, n = columns_of(batch, True)
            chosen = (n >= floor) == in_memory
            history, word, n = history[chosen], word[chosen], n[chosen]
            return history * places + word, np.log10(own(n)) + sent.value.weight[history] - sent.value.word_score[word]

        def dealt_gains(batches: Iterator[pa.RecordBatch], in_memory: bool) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(len(batch)):
                    pair, gain = gains(batch.slice(i, 1), in_memory)
                    yield dealt(pair, {"pair": pair, "gain": gain}, bounds)

        def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                history, word, n = columns_of(batch, False)
                yield pa.RecordBatch.from_pydict({"history": history, "word": word, "used": own(n), "weight": held(sent.value.weight, history),
                                                  "chance": 10 ** held(sent.value.word_score, word)})

        def packed_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for some in blocks(batches):
                history, word, used, weight, chance = (some.column(c).to_numpy() for c in ("history", "word", "used", "weight", "chance"))
                pair = pair_keys(history, word, places)
                order = np.argsort(pair)
                gain = np.log10(used) + weight - np.log10(chance)
                yield dealt(pair[order], {"pair": pair[order], "gain": gain[order]}, bounds)

        text_batches(spark, PART_BATCH_ROWS)
        gained = "part int, pair binary, gain binary"
        entries = seen.mapInArrow(lambda batches: dealt_gains(batches, True), gained).toArrow()
        frequent_pairs = seen.mapInArrow(lambda batches: dealt_gains(batches, False), gained)
        rows = seen.mapInArrow(weighed, "history long, word long, used double, weight double, chance double")
        text_batches(spark, WORD_BATCH_ROWS)
        rows = filled(filled(rows, "word", every.select("place", "chance")), "history", every.select("place", "weight"))
        table = settled(frequent_pairs.unionByName(rows.mapInArrow(packed_again, gained)),
                        new_run_folder(spark, "pair-gains"))
        pair, gain = opened(entries, "pair"), opened(entries, "gain", np.float64)
        order = np.argsort(pair)
        model.pairs, model.pair_gain = pair[order], gain[order]
        sent.destroy()
        text_batches(spark)
        return model, (every, table)


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of many batches, ``HELD`` or a little more at a time."""
    some, size = [], 0
    for batch in batches:
        some.append(batch)
        size += len(batch)
        if size >= HELD:
            yield pa.Table.from_batches(some)
            some, size = [], 0
    if some:
        yield pa.Table.from_batches(some)


def score_texts(docs: DataFrame, model: Katz, tables: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Token counts and scores for every row of ``docs``, beside its columns other than ``text``.

    ``n_tokens`` counts words and the end, ``n_known`` those seen in training; ``base_score`` is
    the additively smoothed word model, ``score`` the back-off model, both as log10 of the text's
    probability. A null or empty text is its end token alone. Repeated rows are scored alike;
    columns of these names are replaced.
    """
    spark = docs.sparkSession
    text_batches(spark)
    words, pairs = tables
    sent = spark.sparkContext.broadcast(model)
    added = ["n_tokens", "n_known", "base_score", "score"]
    kept = [c for c in docs.columns if c not in ("text", *added)]

    @F.pandas_udf("tokens long, frequent long, base double, score double, rare array<long>, pairs array<long>")
    def in_memory(text: pd.Series) -> pd.DataFrame:
        m = sent.value
        keys, at, sizes = token_keys(list(text))
        words = m.places(keys)
        places = words[at]
        pair = pair_keys(m.histories(places, sizes), places, len(m.keys))
        gain = m.gains(pair)
        rows = np.repeat(np.arange(len(sizes)), sizes)
        total = lambda x: np.bincount(rows, x, len(sizes))
        # the tokens of a text are also its histories, as the end token stands before the first
        alone = held(m.backoff, words) + held(m.word_score, words)
        base = np.where(words >= 0, np.log10(held(m.counts, words) + ADDED), 0.0)
        ends = np.cumsum(sizes)

        def others(values: np.ndarray, where: np.ndarray) -> list[np.ndarray]:
            upto = np.concatenate([[0], np.cumsum(where)[ends - 1]]) if len(ends) else [0]
            values = values[where]
            return [values[a:b] for a, b in zip(upto, upto[1:], strict=False)]

        return pd.DataFrame({
            "tokens": sizes, "frequent": total(places >= 0).astype(np.int64),
            "base": total(base[at]), "score": total(alone[at] + np.nan_to_num(gain)),
            "rare": others(places, places < 0), "pairs": others(pair, np.isnan(gain))})

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The pairs of many texts, by part, each with the text it is from."""
        some, size = [], 0
        for batch in batches:
            lists = batch.column("pairs")
            some.append((lists.flatten().to_numpy(), np.repeat(batch.column("at").to_numpy(), lists.value_lengths().to_numpy())))
            size += len(some[-1][0])
            if size >= HELD:
                yield by_part(some)
                some, size = [], 0
        if some:
            yield by_part(some)

    def by_part(some: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        pair, at = map(np.concatenate, zip(*some, strict=True))
        order = np.argsort(pair)
        return dealt(pair[order], {"pair": pair[order], "at": at[order]}, sent.value.bounds)

    def answered(texts: pa.Table, entries: pa.Table) -> pa.Table:
        pair, gain = opened(entries, "pair"), opened(entries, "gain", np.float64)
        order = np.argsort(pair)
        pair, gain = pair[order], gain[order]
        wanted, at = opened(texts, "pair"), opened(texts, "at")
        place = np.searchsorted(pair, wanted)
        found = place < len(pair)
        found[found] = pair[place[found]] == wanted[found]
        ids, to = np.unique(at[found], return_inverse=True)
        return pa.table({"at": ids, "gain": totals(to, gain[place[found]], len(ids))})

    seen = settled(docs.select(F.struct(F.lit(0).alias("_"), *kept).alias("row"), F.monotonically_increasing_id().alias("at"),
                              in_memory("text").alias("part")), new_run_folder(spark, "text-scores"))
    known = words.where("place < 0").select("key", "n", (F.log10("chance") + F.col("backoff")).alias("chance"), F.log10(F.col("n") + ADDED).alias("base"))
    rare = (seen.select("at", F.explode("part.rare").alias("key")).join(known, "key", "left").groupBy("at")
            .agg(F.count("n").alias("known"),
                 F.sum(F.coalesce("base", F.lit(float(np.log10(ADDED))))).alias("base"),
                 F.sum(F.coalesce("chance", F.lit(float(np.log10(model.unseen))))).alias("chance")))
    by_text = seen.select("at", "part.pairs").mapInArrow(asked, "part int, pair binary, at binary")
    gained = settled(by_text.groupBy("part").cogroup(pairs.groupBy("part")).applyInArrow(answered, "at long, gain double")
                     .groupBy("at").agg(F.sum("gain").alias("gain")), new_run_folder(spark, "text-gains"))
    spread = float(np.log10(model.tokens + ADDED * (model.vocabulary + 1)))
    whole = seen.select("row", "at", "part.tokens", "part.frequent", F.col("part.base").alias("in_base"),
                        F.col("part.score").alias("in_score")).join(rare, "at", "left").join(gained, "at", "left")
    zero = F.lit(0.0)
    return whole.select(
        *(F.col("row")[c].alias(c) for c in kept), F.col("tokens").alias("n_tokens"),
        (F.col("frequent") + F.coalesce("known", F.lit(0))).alias("n_known"),
        (F.col("in_base") + F.coalesce("base", zero) - F.col("tokens") * spread).alias("base_score"),
        (F.col("in_score") + F.coalesce("chance", zero) + F.coalesce("gain", zero)).alias("score"))


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of all documents, by a model of the nine tenths that are not held out."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 10 == 0
    docs = read(spark, sf_dir, "documents").select("doc_id", held_out.alias("held_out"), "text")
    model, tables = train(docs.where("not held_out").select("text"))
    scored = score_texts(docs, model, tables)
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
                         "base_score", "score")
