"""Corpus jobs over whole tables, against plain versions of the columns that have one right value."""

import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import tokenizers

from salesmart.llm import boosting, katz, packing, shards, urls

WORD = re.compile(r"[^ \t-\r]+")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def documents(folder):
    rows = pd.read_parquet(f"{folder}/documents.parquet", columns=["doc_id", "text"])
    return [(None if pd.isna(d) else int(d), t) for d, t in zip(rows["doc_id"], rows["text"], strict=True)]


def alike(found, wanted):
    assert Counter(map(repr, found)) == Counter(map(repr, wanted))


def test_shards_hold_all_documents(spark, folder, documents):
    got = shards.shard_documents(spark, folder).collect()
    raw = [(d, (t or "").encode()) for d, t in documents]
    alike([(r.doc_id, r.size, r.text_crc32) for r in got], [(d, len(t) + 8, zlib.crc32(t)) for d, t in raw])
    slots = {s: sorted(r.slot for r in got if r.shard == s) for s in range(24)}
    assert all(x == list(range(len(x))) for x in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_pieces_hold_the_ids_of_all_documents(spark, folder, documents):
    plain = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    wanted = []
    for d, t in documents:
        ids = np.array([*plain.encode(t or "", add_special_tokens=False).ids, 0], "<u4")
        wanted += [(d, i, len(ids[i:i + 1024]), zlib.crc32(ids[i:i + 1024].tobytes()), len(ids)) for i in range(0, len(ids), 1024)]
    alike([(r.doc_id, r.start, r.length, r.ids_crc32, r.doc_tokens) for r in packing.pack_documents(spark, folder).collect()], wanted)


def test_word_model_beside_the_back_off_model(spark, folder, documents):
    rows = []
    for d, t in documents:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
        rows.append((d, zlib.crc32(str("" if d is None else d).encode()) % 10 == 0, [*WORD.findall(text), ""]))
    counts = Counter(w for _, held_out, words in rows if not held_out for w in words)
    total = sum(counts.values())
    base = [sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words) for *_, words in rows]
    got = katz.score_documents(spark, folder).collect()
    alike([(r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in got],
          [(d, h, len(w), sum(x in counts for x in w), total, round(b, 4)) for (d, h, w), b in zip(rows, base, strict=True)])


def test_site_rules_on_all_pages(spark, folder):
    rules = {("net", "/"): "block", ("example.net", "/en/"): "allow", ("example.com", "/de/"): "block", ("org", "/fr/"): "allow"}
    pages = pd.read_parquet(f"{folder}/pages.parquet", columns=["page_id", "url"])
    wanted = {}
    for url in pages["url"]:
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1], re.DOTALL).groups() if url and "://" in url else ("", "")
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fits = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
        best = max(fits, key=lambda r: len(r[0] + r[1]), default=None)
        wanted[url] = (host, path, best and best[0] + best[1], best and rules[best])
    got = urls.judge_pages(spark, folder)
    assert got.count() == len(pages)
    by_id = {p: u for p, u in zip(pages["page_id"], pages["url"], strict=True)}
    for r in got.dropDuplicates(["page_id"]).collect() if len(by_id) == len(pages) else []:
        host, path, rule, verdict = wanted[by_id[r.page_id]]
        assert (r.host, r.path, r.rule) == (host, path, rule) and r.verdict == (verdict or r.verdict)


def test_counts_of_the_base_rules(spark, folder, documents):
    def count(text):
        words = WORD.findall(text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated),
                len(words) < 50 or 100 * len(repeated) > 50 * len(words))
    got = boosting.apply_quality_rules(spark, folder).collect()
    alike([(r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in got],
          [(d, *count(t)) for d, t in documents])
    assert not any(r.kept and r.base_failed for r in got)
