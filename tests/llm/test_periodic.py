"""Runs in made-up texts, against a search that tries every period."""

import random

import numpy as np

from salesmart.llm import periodic


def plain_runs(codes, shortest):
    runs = {}
    for period in range(1, len(codes) // 3 + 1):
        at = 0
        while at + period < len(codes):
            start = at
            while at + period < len(codes) and codes[at] == codes[at + period]:
                at += 1
            if at + period - start >= max(shortest, 3 * period):
                runs.setdefault((start, at + period - start), period)
            at += 1
    return sorted((start, length, period) for (start, length), period in runs.items())


def test_runs_equal_those_of_every_period():
    rng = random.Random(5)
    for _ in range(1500):
        codes = [rng.randrange(rng.choice([1, 2, 3])) for _ in range(rng.randint(0, 90))]
        start, period = rng.randint(0, 40), rng.randint(1, 12)
        for i in range(start + period, len(codes)):
            if rng.random() < 0.99:
                codes[i] = codes[i - period]
        shortest = rng.choice([3, 6, 24])
        assert periodic.runs_of(np.array(codes, dtype=np.int64), shortest) == plain_runs(codes, shortest)


def test_long_texts_of_few_words():
    assert periodic.runs_of(np.zeros(200_000, np.int64)) == [(0, 200_000, 1)]
    assert periodic.runs_of(np.tile(np.arange(1000), 50)) == [(0, 50_000, 1000)]


def test_texts_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(periodic, "LOOKUPS", 7)
    rows = [(1, "a " + "b c\t" * 20 + "b d", 0), (1, "a " + "b c\t" * 20 + "b d", 0), (2, None, 1), (3, " \n ", 1),
            (None, "x y " * 30, 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, runs long")
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in periodic.find_runs(df).collect()]
    # a no-break space does not separate words
    assert got == [(1, [(1, 41, 2)], "a b c d")] * 2 + [(2, [], ""), (3, [], ""), (None, [(0, 30, 1)], "x y")]
    assert periodic.find_runs(df.limit(0)).count() == 0
    best = periodic.summarise_runs(df).collect()
    assert (best[0].start, best[0].length, best[0].period, best[0].exponent_milli) == (1, 41, 2, 20500)
    assert (best[2].n_runs, best[2].start, best[2].exponent_milli) == (0, None, None)
