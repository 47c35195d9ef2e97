"""Piece ids and decoded texts, against the sentencepiece library."""

import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from salesmart.llm import pieces


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL)


def test_texts_and_ids_equal_the_library(path, monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED", 50)
    ours, library = pieces.load_model(path), sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(3)
    vocabulary = [library.id_to_piece(i).replace("▁", " ") for i in range(259, library.vocab_size())]
    texts = ["", " ", " " * 3000, "a" * 2000, "=-" * 300, "\x00\t\n\n x", "▁ ▁x", "<s>a</s> <0x41>", "m².x", "日本語 \U0001f600é"]
    texts += ["".join(rng.choices(vocabulary, k=rng.randint(1, 12))) for _ in range(2000)]
    texts += ["".join(rng.choices(" aeth\n0-=._²é", k=rng.randint(1, 40))) for _ in range(2000)]
    for text in texts:
        ids = library.encode(text, add_bos=True, add_eos=True)
        packed = ours.encode(text)
        assert np.frombuffer(packed, "<u4").tolist() == ids, text
        assert ours.decode(packed) == library.decode(ids)
    for _ in range(2000):
        ids = rng.choices([*range(1, 259), *rng.sample(range(259, 32000), 200), 28705], k=rng.randint(1, 8))
        assert ours.decode(np.array(ids, "<u4").tobytes()) == library.decode(ids), ids


def test_odd_rows(spark, path):
    rows = [(1, "two words", "x"), (1, "two words", "x"), (2, None, None), (None, "", "x")]
    df = pieces.encode_texts(spark.createDataFrame(rows, "doc_id long, text string, ids string"), path)
    got = df.select("doc_id", F.octet_length("ids"), pieces.decoded(F.col("ids"), path)).collect()
    assert [tuple(r) for r in got] == [(1, 16, "two words")] * 2 + [(2, 8, ""), (None, 8, "")]
    assert pieces.encode_texts(df.limit(0), path).count() == 0
