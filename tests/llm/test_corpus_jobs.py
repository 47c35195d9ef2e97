"""Corpus jobs on small made-up rows, against plain versions of what they compute."""

import math
from pathlib import Path
import os
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

from salesmart.llm import boosting, contamination, cotraining, katz, licenses, packing, shards, templates, urls
from salesmart.session import work_root

TEXTS = ["one two three", "", None, "one two three", "é ü\nline\nline " * 40, "word " * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "no id", "x"), (0, "id again", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, size string").repartition(3).cache()


def test_shards_are_even_and_gapless(spark, tmp_path):
    spark.range(1003).selectExpr("id", "'x' slot", "id shard").repartition(5).write.parquet(str(tmp_path / "t"))
    got = shards.shuffle_into_shards(spark.read.parquet(str(tmp_path / "t")), shards=7).toPandas()
    assert sorted(got["id"]) == list(range(1003))
    for _, slots in got.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots))) and len(slots) in (143, 144)


def test_rows_are_dealt_alike_in_populations_of_any_size(monkeypatch):
    monkeypatch.setattr(shards, "DRAW_LIMIT", 20)
    rng = np.random.default_rng(3)
    for marked, others, taken in [(40, 60, 30), (3, 200, 150), (90, 10, 95), (50, 50, 1)]:
        drawn = np.bincount([shards.draw_marked(rng, marked, others, taken) for _ in range(20_000)], minlength=101)
        ways = [math.comb(marked, k) * math.comb(others, taken - k) / math.comb(marked + others, taken) if k <= taken else 0 for k in range(101)]
        assert np.abs(drawn / 20_000 - ways).max() < 0.015
    assert [shards.draw_marked(rng, *x) for x in [(30, 9, 39), (30, 9, 0), (0, 50, 9), (50, 0, 9)]] == [30, 0, 0, 9]
    parts = {i: 100 + i for i in range(9)}
    matrix = shards.communication_matrix(parts, 7, 0)
    assert {p: int(x.sum()) for p, x in matrix.items()} == parts
    assert sorted(set(sum(matrix.values()).tolist())) == [133, 134]


def test_packing_round_trip(docs):
    folder = os.environ["TOKENIZER_DIR"]
    got = packing.pack(docs, folder, keep_ids=True).toPandas()
    encoding = packing.load_encoding(folder)
    want = Counter((r.doc_id, *encoding.encode_ordinary(r.text or ""), 0) for r in docs.collect() if r.doc_id)
    texts = {d: tuple(np.concatenate([np.frombuffer(x, "<u4") for x in g.sort_values("start")["ids"]]).tolist())
             for d, g in got[got["doc_id"] > 0].groupby("doc_id")}
    assert Counter((int(d), *ids) for d, ids in texts.items()) == want
    assert all(zlib.crc32(r.ids) == r.ids_crc32 for r in got.itertuples())
    for _, g in got.sort_values("offset").groupby("sequence_id"):
        assert g["offset"].tolist() == [0, *g["length"].cumsum().tolist()[:-1]] and g["length"].sum() <= 1024


def test_added_token_inside_a_text(spark):
    folder = os.environ["TOKENIZER_DIR"]
    plain = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = ["one <|endoftext|> two", "<|endoftext|><|endoftext|>\n", "a<|endoftext|", "no such token"]
    got = packing.cut_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), folder, keep_ids=True).collect()
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in got} == {
        i: [*plain.encode(t, add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}


def test_a_million_blanks_in_a_row():
    encode = packing.Encoder(os.environ["TOKENIZER_DIR"])
    plain = tokenizers.Tokenizer.from_file(os.path.join(encode.folder, "byte_bpe_50k.json"))
    text = "a" + " " * 1_200_000 + "b<|endoftext|>"
    assert encode(text) == plain.encode(text, add_special_tokens=False).ids


def test_plan_wastes_little():
    lengths = np.random.default_rng(1).integers(1, 513, 20_000)
    plan = packing.plan_sequences(dict(zip(*(x.tolist() for x in np.unique(lengths, return_counts=True)), strict=True)), 512)
    used = int((plan["sequence"] + plan["repeats"]).max())
    assert int((plan["copies"] * plan["repeats"]).sum()) == 20_000
    assert used <= 1.02 * lengths.sum() / 512


def test_licenses(spark):
    texts = ["a\nReleased under the MIT License.\nb", "Licensed under the Apache License,\nVersion 2.0 (the \"License\"); you may "
             "not use this file except in compliance with the License.", "license plates", None, ""]
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.licenses for r in found} == {0: ["MIT"], 1: ["Apache-2.0"]}


def test_notices_with_colons_and_semicolons(spark):
    notice = ("This program is free software{} you can redistribute it and/or modify\nit under the terms of the GNU {}General Public "
              "License as published by\nthe Free Software Foundation{} either version {} of the License, or\n(at your option) any later version.\n\nMore.")
    cases = {(":", "", ",", "3"): "GPL-3.0-or-later", (";", "", ";", "2"): "GPL-2.0-or-later", (";", "", ";", "3"): "GPL-3.0-or-later",
             (";", "Lesser ", ";", "2.1"): "LGPL-2.1-or-later", (":", "Affero ", ",", "3"): "AGPL-3.0-or-later"}
    found = licenses.find_licenses(spark.createDataFrame([(notice.format(*c),) for c in cases], "text string")).collect()
    assert {r.text: r.licenses for r in found} == {notice.format(*c): [name] for c, name in cases.items()}


def test_short_items_are_found_as_whole_words(spark):
    texts = ["it is known", "oh no", "no, never", "non\nno", "know no-one"]
    found = contamination.find_items(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                     spark.createDataFrame([(1, "no")], "item_id long, text string")).collect()
    assert {r.doc_id for r in found if r.leaks} == {1, 2, 3, 4}


def test_backing_off_beats_single_words_on_texts_held_out(spark):
    # made-up language: each word has few successors
    rng = np.random.default_rng(8)
    after = rng.zipf(1.5, (300, 6)) % 300
    def text():
        words = [int(rng.integers(300))]
        for _ in range(60):
            words.append(int(after[words[-1], rng.integers(6)]) if rng.random() < 0.9 else int(rng.integers(300)))
        return " ".join(f"w{w}" for w in words)
    texts = spark.createDataFrame([(text(),) for _ in range(400)], "text string")
    scored = katz.score_texts(spark.createDataFrame([(text(),) for _ in range(40)], "text string"), *katz.train(texts)).toPandas()
    assert scored["score"].sum() > 0.8 * scored["base_score"].sum()
    some = katz.discounts({1: 1000, 2: 300, 3: 150, 4: 90, 5: 40, 6: 60})
    assert (some[:2] < 1).all() and some[-1] == 1 and (some > 0).all()


def test_urls(spark):
    cases = {"http://A.Net/x": ("a.net", "/x", "net/", "block"), "https://m.example.net/en/1?q": ("m.example.net", "/en/1", "example.net/en/", "allow"),
             "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"), "http://a.net": ("a.net", "", None, "allow"),
             "http://anet/": ("anet", "/", None, "allow"), "http://cheap-pills.example.com/en/": ("cheap-pills.example.com", "/en/", None, "block"),
             "http://x.org/fr/?a://b": ("x.org", "/fr/", "org/fr/", "allow"), "no url": ("", "", None, "allow"), None: ("", "", None, "allow")}
    found = urls.judge_urls(spark.createDataFrame([(u,) for u in cases], "url string")).collect()
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in found} == cases


def test_unwanted_hosts(spark):
    blocked = ["free-bets.example.com", "m.ads-track.example.com", "casino.example.com", "www.my-casino.example.com", "CASINO:8080",
               "online-poker.example.com", "cheap-pills.example.com", "adult-x.example.com", "spam-farm.example.com", "free-money.example.com"]
    allowed = ["alphabet.example.com", "roads.example.com", "uploads.example.com", "track.example.com", "essex.example.com", "farm.example.com", "free.example.com"]
    rows = [(f"http://{h}/a", "block") for h in blocked] + [(f"http://{h}/casino-x/ads", "allow") for h in allowed]
    found = urls.judge_urls(spark.createDataFrame(rows, "url string, want string")).collect()
    assert [r.url for r in found if r.verdict != r.want] == []


def test_katz_probabilities_sum_to_one(spark):
    texts = [" ".join(f"w{(i * i + j * k) % (5 + j % 23)}" for j in range(60)) for i in range(12) for k in (1, 3)] + [f"only{i}" for i in range(30)]
    model, table = katz.train(spark.createDataFrame([(t,) for t in texts], "text string"), share=0)
    chance = 10 ** model.word_score
    assert math.isclose(chance.sum() + model.unseen, 1, rel_tol=1e-9)
    for h in range(len(model.keys)):
        after = 10 ** model.score(np.arange(len(model.keys)), np.full(len(model.keys), h))
        assert math.isclose(after.sum() + 10 ** model.backoff[h] * model.unseen, 1, rel_tol=1e-6)
    got = katz.score_texts(spark.createDataFrame([("w1 w2 never", 1), (None, 2)], "text string, n_known int"), model, table).collect()
    assert sorted((r.n_tokens, r.n_known) for r in got) == [(1, 1), (4, 3)]


def test_katz_scores_do_not_depend_on_memory(spark):
    texts = [" ".join(f"w{(i * i + j * k) % (5 + j % 23)}" for j in range(60)) for i in range(12) for k in (1, 3)] + [f"only{i} w1" for i in range(30)]
    trained = spark.createDataFrame([(t,) for t in texts], "text string")
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, "w1 never only3 w1 w2", "only5 only6", None])], "id int, text string")
    whole, some, none = ({r.id: r for r in katz.score_texts(docs, *katz.train(trained, share=share)).collect()} for share in (0, 0.02, 1))
    for i, row in whole.items():
        for other in (some[i], none[i]):
            assert (row.n_tokens, row.n_known) == (other.n_tokens, other.n_known)
            assert math.isclose(row.score, other.score, rel_tol=1e-9) and math.isclose(row.base_score, other.base_score, rel_tol=1e-9)


def test_katz_counts_pairs_within_a_task():
    parts = [(np.array([7, 3, 7]), np.array([1, 0, 1])), (np.array([3, 9]), np.array([0, 2]))]
    assert [b.to_pylist() for b in katz.gathered(iter(parts), ["word"])] == [[{"word": 0, "n": 2}, {"word": 1, "n": 2}, {"word": 2, "n": 1}]]


def test_katz_keeps_only_tables_that_scoring_reads(spark):
    settings = {key: spark.conf.get(key) for key in katz.SPARING}
    katz.train(spark.createDataFrame([("a b a b c",), ("b c d",)], "text string"), share=1)
    left = {path.name.rsplit("-", 1)[0] for path in Path(work_root(spark).removeprefix("file:")).iterdir()}
    assert {"word-scores", "pair-gains"} <= left and "pair-counts" not in left
    assert settings == {key: spark.conf.get(key) for key in katz.SPARING}


def test_katz_parts_share_the_tokens_of_a_frequent_history(spark, monkeypatch):
    monkeypatch.setattr(katz, "PART_TOKENS", 100)
    # made-up texts in which every other word is the same
    texts = [" ".join(f"the w{(i * j) % 211}" for j in range(40)) for i in range(30)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    model, tables = katz.train(docs, share=0.004)
    parts = tables[1].select("part", F.length("pair").alias("size")).where("size > 0").groupBy("part").agg(F.sum("size")).collect()
    assert len(parts) > 10 and max(r[1] for r in parts) <= 8 * 200
    one = {r.id: r.score for r in katz.score_texts(docs.select(F.hash("text").alias("id"), "text"), model, tables).collect()}
    monkeypatch.undo()
    for row in katz.score_texts(docs.select(F.hash("text").alias("id"), "text"), *katz.train(docs, share=0)).collect():
        assert math.isclose(row.score, one[row.id], rel_tol=1e-9)


def test_driver_gets_pairs_in_large_pieces(spark, monkeypatch):
    rows, kind = [], type(spark.range(1))
    whole = kind.toArrow
    monkeypatch.setattr(kind, "toArrow", lambda df: rows.append(whole(df)) or rows[-1])
    monkeypatch.setattr(kind, "toPandas", None)
    model, _ = katz.train(spark.createDataFrame([(" ".join(f"w{i * j % 97}" for j in range(200)),) for i in range(20)], "text string"), share=0)
    assert len(model.pairs) > 1000 and rows[-1].num_rows < 10


def test_word_weights_need_little_memory_beside_the_sample():
    rng = np.random.default_rng(3)
    rows = [np.unique(rng.integers(0, cotraining.BUCKETS, 4000)).astype("<i4") for _ in range(2000)]
    tracemalloc.start()
    cotraining.fit_words(rows, (np.arange(len(rows)) % 3 == 0).astype(float), steps=1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 1.5 * sum(r.nbytes for r in rows)


def test_article_text(spark):
    page = ("<html><body><nav>Menu</nav><article><h1>Ti&amp;tle {0}</h1><p>Share this<p>a{0}<b>{0}bo</b>{0}ld<br>next {0}<div class='comments'>no</div>"
            "<script>x='</p>'</script><p>end {0}</article><footer>c</footer>")
    rows = [(i, "http://h.example/", page.format(i)) for i in range(8)] + [(8, None, None), (9, "", "plain")]
    found = templates.extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    got = {r.page_id: r.text for r in found}
    assert got[8] == "" and got[9] == "plain" and got[3] == "Ti&tle 3 a33bo3ld next 3 end 3"


def test_articles_keep_their_own_words(spark):
    notice = "This notice stands on every page of this host and is a good deal longer than twelve words in all"
    page = ("<html><body><article><h1>Report</h1><p>Own {0}<p>By <b>author {0}</b> today<div class='x1'><p>" + notice + "</div></article></body></html>")
    copy = "<html><body><article><h1>Title</h1><p>Short text</article></body></html>"
    near = copy.replace("</article>", "</article><footer>{0}</footer>")
    rows = [(i, "http://h.example/", page.format(i)) for i in range(8)] + [(i, "http://copies.example/", copy) for i in range(10, 18)]
    rows += [(i, "http://near.example/", near.format(i)) for i in range(20, 28)]
    found = templates.extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {**{i: f"Report Own {i} By author {i} today" for i in range(8)},
                                                  **{i: "Title Short text" for i in (*range(10, 18), *range(20, 28))}}


def test_template_removes_menus_without_telling_names(spark):
    page = ("<html><body><div><p>Home<p>Offers</div><div><h1>Title {0}</h1><p>Words of page {0}</div>"
            "<div><p>This site is run by volunteers</div></body></html>")
    pages = spark.createDataFrame([(i, "http://plain.example/", page.format(i)) for i in range(9)], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in templates.extract_articles(pages).collect()}
    assert got == {i: f"Title {i} Words of page {i}" for i in range(9)}
    # too few pages to deduce a template from
    few = templates.extract_articles(pages.where("page_id < 3")).collect()
    assert all("Offers" in r.text and "volunteers" in r.text for r in few)


@pytest.mark.parametrize("page, text", [
    ("<body><header>Site name</header><p>Text</p>", "Text"),
    ("<article class='no-sidebar'><header><h1>Title</h1></header><p>Text</article>", "Title Text"),
    ("<body><aside><article>teaser</article></aside><main><p>Text</main>", "Text"),
    ("<article>Text<section class='comments'><article class='comment'>reply</article></section></article>", "Text"),
    ("<p title=don't>Text</p> 1 < 2 <i", "Text 1 < 2"),
    ("<p>Text" + "<a " * 200_000, "Text"), ("<div>" * 3000 + "Text", "Text")])
def test_article_of_one_page(page, text):
    assert templates.article_text(page, set()) == text


def test_edited_items_are_found(spark):
    item = "The quick brown fox jumps over the lazy dog while seven wizards boil nine large eggs in a pot of cold tea"
    edited = item.replace("quick", "quikc").replace("eggs", "egg")
    texts = [f"x {item} y", f"x {edited.upper()} y", "x " + item[:60], None, "", "nothing here"]
    found = contamination.find_items(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                     spark.createDataFrame([(7, item), (8, None), (9, " ")], "item_id long, text string")).collect()
    assert {r.doc_id: [(x.item_id, x.distance) for x in r.leaks] for r in found} == {0: [(7, 0)], 1: [(7, 3)], 2: [], 3: [], 4: [], 5: []}


def test_text_counts():
    text = "a b c é\nx\n\na b c é\nx\n# |"
    assert boosting.text_shape(text)[0] == [12, 12, 2, 2, 10]
    assert boosting.text_shape(None)[0] == boosting.text_shape(" \n")[0] == [0] * 5


def test_trees_are_monotonic_and_accurate():
    rng = np.random.default_rng(0)
    x = rng.random((3000, 3))
    y = ((x[:, 0] > 0.6) ^ (x[:, 1] > 0.8)).astype(float)
    assert ((boosting.grow_trees(x, y, set()).score(x) > 0) == y).mean() > 0.97
    held = boosting.grow_trees(x, y, {0})
    line = np.column_stack([np.linspace(0, 1, 200), np.full(200, 0.9), np.full(200, 0.5)])
    assert (np.diff(held.score(line)) >= -1e-12).all()


def test_few_labels_among_many_documents_are_used(spark):
    # made-up documents, one in a hundred labelled
    docs = spark.range(6000).selectExpr("id doc_id", "'en' lang", "'web' source", "if(id % 200 = 0, 'awful nasty words', 'good plain words') text")
    labels = docs.where("doc_id % 100 = 0").selectExpr("doc_id", "1 quality", "if(doc_id % 200 = 0, 1, 0) toxic")
    assert cotraining.learn_views(docs, labels, rows=120) is not None
    assert cotraining.learn_views(docs.where("false"), labels) is None


def test_classifier_on_kept_back_labels(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = cotraining.learn_views(docs.where("doc_id % 5 <> 0"), labels)
    judged = cotraining.classify(docs.where("doc_id % 5 = 0"), model).join(labels, "doc_id").toPandas()
    assert (judged["kept"] == ((judged["quality"] == 1) & (judged["toxic"] == 0))).mean() > 0.85
    assert cotraining.classify(docs.limit(3), None).where("kept").count() == 3
