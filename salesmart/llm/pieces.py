"""Encoding into the pieces of a SentencePiece BPE model, and decoding.

Such a model joins neighbouring pieces, best score first and leftmost among equals, until
nothing can be joined. Two pieces are compatible if joining their text anew gives these two again, and
a text's encoding is the one sequence in which all neighbours are compatible. So every prefix
of a text has one last piece: the one that ends there and is compatible with the last piece of
the prefix before it. An automaton over the vocabulary finds the pieces that end at each place; the
table of last pieces is filled from left to right and the encoding read off it backwards.

No piece holds a space after another character, or letters beside other signs, so a text is cut
there first, and the encodings of short cuts are remembered.
"""

from __future__ import annotations

import codecs
import functools
import os
import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.common import read, text_batches

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
NEVER = float("-inf")
LETTER, OTHER = r"[^\W\d_²]", r"[\W\d_²]"
CUTS = re.compile(rf"{SPACE}*{LETTER}+|{SPACE}*(?:(?!{SPACE}|\n){OTHER})+|{SPACE}+|\n+")
CROSSING = re.compile(rf"[^{SPACE}]{SPACE}|{LETTER}(?!{SPACE}){OTHER}|(?!{SPACE}){OTHER}{LETTER}|[^\n]\n|\n[^\n]")
REMEMBERED = 500_000
REMEMBERED_CHARS = 48

codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))


class PieceModel(dict):
    """A BPE model; as a dictionary, it gives the ids of a cut of text as little-endian 32-bit integers."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.vocab_size()
        pieces = [model.id_to_piece(i) for i in range(size)]
        special = [model.is_control(i) or model.is_unknown(i) for i in range(size)]
        plain = [i for i in range(size) if not special[i] and not model.is_byte(i)]
        if (model.normalize(" a  ﬁ ") != "▁▁a▁▁ﬁ▁" or any(map(model.is_unused, range(size)))
                or sum(map(model.is_byte, range(size))) != 256 or any(CROSSING.search(pieces[i]) for i in plain)):
            raise ValueError(f"{path} changes texts before encoding, lacks byte pieces, or joins words with other signs")
        packed = [np.array([i], "<u4").tobytes() for i in range(size)]
        self.begin, self.end = packed[model.bos_id()], packed[model.eos_id()]
        self.scores = {pieces[i]: model.get_score(i) for i in plain}
        #: ids by piece, and by number for single bytes
        self.packed: dict[str | int, bytes] = {pieces[i]: packed[i] for i in plain}
        self.surfaces = [b"" if special[i] else pieces[i].replace(SPACE, " ").encode() for i in range(size)]
        self.stray = frozenset(i for i in range(size) if model.is_byte(i))
        for i in self.stray:
            byte = int(pieces[i][3:5], 16)
            self.packed[byte], self.surfaces[i] = packed[i], bytes([byte])
        self.automaton = ahocorasick.Automaton()
        for piece in self.scores:
            self.automaton.add_word(piece, (piece, len(piece)))
        self.automaton.make_automaton()
        self.growth = functools.cache(self.growth)
        self.borders: defaultdict[str, dict[str, bool]] = defaultdict(dict)

    def growth(self, piece: str) -> list[tuple[str, str, float]]:
        """How joining builds a piece: its first and last part at each step, and the score of the next join."""
        parts, steps = list(piece), []
        while True:
            score, at = max(((self.scores[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False))
                             if a + b in self.scores), default=(NEVER, 0))
            steps.append((parts[0], parts[-1], score))
            if score == NEVER:
                return steps
            parts[-at:2 - at] = [parts[-at] + parts[1 - at]]

    def compatible(self, left: str, right: str) -> bool:
        """Whether joining keeps the border between two pieces; at the start of a text, ``left`` is empty."""
        after = self.growth(right)
        if after[-1][0] != right:
            return False  # joining never builds this piece
        if not left:
            return True
        before = self.growth(left)
        i = j = 0
        while True:
            _, last, sooner = before[i]
            first, _, later = after[j]
            across = self.scores.get(last + first, NEVER)
            if across > sooner and across >= later:
                return False
            if sooner == later == NEVER:
                return True
            if sooner >= later:
                i += 1
            else:
                j += 1

    def split(self, text: str) -> list[str]:
        """The pieces of a text of any length; characters outside the vocabulary stand alone."""
        last, borders = [""] * (len(text) + 1), self.borders
        for stop, (piece, size) in self.automaton.iter(text):
            stop += 1
            if not last[stop]:
                left = last[stop - size] or text[stop - size - 1:stop - size]
                holds = borders[left].get(piece)
                if holds is None:
                    holds = borders[left][piece] = self.compatible(left, piece)
                if holds:
                    last[stop] = piece
        found, at = [], len(text)
        while at:
            found.append(last[at] or text[at - 1])
            at -= len(found[-1])
        return found[::-1]

    def __missing__(self, cut: str) -> bytes:
        packed = b"".join([self.packed.get(piece) or b"".join(self.packed[byte] for byte in piece.encode())
                           for piece in self.split(cut)])
        if len(cut) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED:
                self.clear()
                self.borders.clear()
            self[cut] = packed
        return packed

    def encode(self, text: str) -> bytes:
        spaced = SPACE + text.replace(" ", SPACE) if text else ""
        return b"".join([self.begin, *map(self.__getitem__, CUTS.findall(spaced)), self.end])

    def decode(self, ids: bytes) -> str:
        """The text of ids. The space that encoding puts in front goes; stray bytes become U+FFFD."""
        numbers = np.frombuffer(ids, "<u4").tolist()
        joined = b"".join(map(self.surfaces.__getitem__, numbers))
        first = next((i for i in numbers if self.surfaces[i]), None)
        return (joined if first in self.stray else joined.removeprefix(b" ")).decode(errors="each_byte")


@functools.lru_cache(1)
def load_model(path: str) -> PieceModel:
    return PieceModel(path)


def encode_texts(df: DataFrame, path: str, text: str = "text") -> DataFrame:
    """Add ``ids``, each text's piece ids with begin and end ids, as little-endian 32-bit integers.

    ``path`` names the model file, which every executor must be able to read. An ``ids`` column in
    ``df`` is replaced, others stay. A null text counts as empty and has the two outer ids only.
    Repeated rows get equal ids, an empty table stays empty, and texts of any length are encoded whole.
    """
    text_batches(df.sparkSession)

    @F.pandas_udf("binary")
    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = load_model(path)
        for batch in texts:
            yield pd.Series([model.encode(t or "") for t in batch], dtype=object)

    return df.withColumn("ids", encode(F.col(text)))


def decoded(ids: Column, path: str) -> Column:
    """The text that a column of packed ids stands for; null for null."""

    @F.pandas_udf("string")
    def decode(packed: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = load_model(path)
        for batch in packed:
            yield pd.Series([None if p is None else model.decode(p) for p in batch], dtype=object)

    return decode(ids)


def encode_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of pieces of each document, and digests of its ids and of the text decoded from them."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    found = encode_texts(read(spark, sf_dir, "documents").select("doc_id", "text"), path)
    found = found.select("doc_id", "ids", decoded(F.col("ids"), path).alias("decoded"))
    return found.select(
        "doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
