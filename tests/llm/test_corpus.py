"""Corpus operators against brute force and the published tokenizer, on small texts made up for the tests."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendlens.llm import bpe, byte_repeats, decontamination, html_text, near_duplicates, quality_rules, sharding, substring_dedup, toxicity
from spendlens.llm.components import components
from spendlens.llm.labelled_pages import page as labelled_page
from spendlens.llm.shingles import overlap, shingle_set

SCHEMA = "doc_id long, text string, source string, id int, at int"


def made_up_texts(count=120):
    """Random words with exact copies, near copies, shared passages and odd rows."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(400)]
    passage = " ".join(rng.choices(words, k=90))
    texts = [None, "", " \n ", "one", passage, passage]
    while len(texts) < count:
        kind, fresh = rng.random(), rng.choices(words, k=rng.randint(5, 160))
        if kind < 0.25:
            copy = (texts[rng.randrange(4, len(texts))]).split()
            copy[rng.randrange(len(copy))] = "CHANGED"
            texts.append(" ".join(copy))
        elif kind < 0.4:
            texts.append(" ".join(fresh[:30]) + "\n" + passage + " " + " ".join(fresh[30:]))
        else:
            texts.append(" ".join(fresh))
    return texts


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def documents(spark, texts):
    # `id` and `at` clash with names that the operators use themselves.
    return spark.createDataFrame([(n, t, f"host{n % 3}", 7, 7) for n, t in enumerate(texts)], SCHEMA).repartition(5)


def test_tokens_equal_the_published_tokenizer(spark, documents, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    known = Tokenizer.from_file(path)
    odd = ["ΑΣ ΑΣΑ İ", "x<|endoftext|>Y it'S", "ab" * 900, "a\x1cb\x1d  c", "é́ 12½"]
    rows = spark.createDataFrame(list(enumerate(texts + odd)), "doc_id long, text string")
    shared = bpe.tokenizer_spec(spark, path)
    found = rows.withColumn("ids", bpe.encoded(F.col("text"), shared)).withColumn("back", bpe.decoded(F.col("ids"), shared))
    for row in found.collect():
        ids = known.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["ids"] == ids and row["back"] == known.decode(ids, skip_special_tokens=False)


def test_near_duplicates_equal_brute_force(documents, texts):
    sets = [shingle_set(t) for t in texts]
    group = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            common, union = overlap(sets[a], sets[b])
            if common and 100 * common >= 75 * union and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = {r["doc_id"]: r for r in near_duplicates.near_duplicates(documents).collect()}
    assert [found[n]["component_id"] for n in range(len(texts))] == group
    assert all(r["kept"] == (r["component_id"] == n) for n, r in found.items())


def test_members_of_large_groups_keep_their_other_links(spark, monkeypatch):
    """Three thousand near copies, and documents that are close to one of them but not to most."""
    rng = random.Random(8)
    base = [f"w{n}" for n in range(200)]
    rows = []
    for n in range(3000):
        copy = list(base)
        for at in rng.sample(range(200), 2):
            copy[at] = f"c{n}-{at}"
        rows.append(copy)
    for n in range(120):
        copy = list(rows[rng.randrange(3000)])
        for at in range(0, 200, 50):
            copy[at + rng.randrange(40)] = f"x{n}-{at}"
        rows.append(copy)
    sets = [set(shingle_set(" ".join(r)).tolist()) for r in rows]
    share = lambda a, b: 100 * len(a & b) >= 75 * len(a | b)
    assert any(sum(share(s, o) for o in sets[:3000]) < 1500 for s in sets[3000:])
    linked = [any(share(s, o) for o in sets[:3000]) for s in sets[3000:]]
    table = spark.createDataFrame([(n, " ".join(r)) for n, r in enumerate(rows)], "doc_id long, text string")
    for most in (20_000, 2000):
        monkeypatch.setattr(near_duplicates, "NODE_ROWS", most)
        found = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(table.repartition(4)).collect()}
        assert sum(found[n] == 0 for n in range(3000)) == 3000
        assert sum(found[3000 + n] == 0 for n in range(120) if linked[n]) >= 0.99 * sum(linked)


def test_large_nodes_branch(documents, monkeypatch):
    whole = {tuple(r) for r in near_duplicates.near_duplicates(documents).collect()}
    monkeypatch.setattr(near_duplicates, "NODE_ROWS", 8)
    assert {tuple(r) for r in near_duplicates.near_duplicates(documents).collect()} == whole


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(n, n + 1) for n in range(40)] + [(90, 91), (91, 90), (5, 5)], "a long, b long")
    assert {tuple(r) for r in components(links).collect()} == {(n, 0) for n in range(41)} | {(90, 90), (91, 90)}


def test_word_passages_equal_brute_force(documents, texts):
    first, found = {}, {r["doc_id"]: r for r in substring_dedup.without_repeats(documents).collect()}
    for n, text in enumerate(texts):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for at in range(len(words) - 12):
            if first.setdefault(tuple(words[at:at + 13]), n) != n:
                gone[at:at + 13] = [True] * 13
        assert found[n]["n_removed"] == sum(gone)
        assert found[n]["kept_text"].encode() == b" ".join(w for w, g in zip(words, gone) if not g)


def test_every_copy_in_a_document_loses_its_repeated_words(spark):
    # Numbered words stand for passages: the second text repeats a block of which the first one holds only a part.
    p, q, x, z = ([f"{c}{n}" for n in range(size)] for c, size in (("p", 20), ("q", 20), ("x", 15), ("z", 15)))
    rows = [(3, " ".join(p + x)), (5, " ".join(p + q + z + p + q))]
    found = substring_dedup.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["kept_text"] for r in found} == {3: " ".join(p + x), 5: " ".join(q + z + q)}


def test_byte_strings_equal_brute_force(documents, texts):
    size, coded = 400, [(t or "").encode() for t in texts]
    counts = Counter(b[at:at + size] for b in coded for at in range(len(b) - size + 1))
    found = {r["doc_id"]: r for r in byte_repeats.without_copies(documents).collect()}
    for n, content in enumerate(coded):
        gone = np.zeros(len(content), bool)
        for at in range(len(content) - size + 1):
            if counts[content[at:at + size]] > 1:
                gone[at:at + size] = True
        assert bytes(found[n]["kept"]) == bytes(b for b, g in zip(content, gone) if not g)


def test_shards_are_even_gapless_and_reproducible(documents):
    rows = documents.select("doc_id", "text").union(documents.select("doc_id", "text"))
    found = sharding.shuffled_shards(rows, 7).toPandas()
    sizes = found.groupby("shard")["slot"].agg(["count", "nunique", "max"])
    assert len(found) == 240 and sizes["count"].max() - sizes["count"].min() <= 1
    assert (sizes["count"] == sizes["nunique"]).all() and (sizes["max"] + 1 == sizes["count"]).all()
    again = sharding.shuffled_shards(rows.repartition(3), 7).toPandas()
    key = ["doc_id", "shard", "slot"]
    assert found[key].sort_values(key).values.tolist() == again[key].sort_values(key).values.tolist()
    assert sharding.shuffled_shards(rows.limit(0), 7).count() == 0


def test_changed_questions_are_found_by_their_template(spark):
    # A made-up question, returned with other values.
    question = "Yesterday morning Alice bought 5 apples and 3 pears for 12 dollars at the market, then she gave Bob 5 apples and kept the rest."
    changed = question.replace("Alice", "Carol").replace("5", "7").replace("12 dollars", "20 euros")
    mixed = changed.replace("7 apples and kept", "9 apples and kept")
    docs = spark.createDataFrame([(1, "so " + question), (2, changed + " Then"), (3, mixed), (4, None), (5, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(8, question), (9, None)], "item_id long, text string")
    found = {r["doc_id"]: (r["item_ids"], r["verbatim"]) for r in decontamination.contaminated(docs, benchmark).collect()}
    assert found == {1: ([8], True), 2: ([8], False)}
    assert decontamination.contaminated(docs, benchmark.limit(0)).count() == 0


def test_questions_in_capitals_are_found(spark):
    # A made-up question.
    question = "The old harbour has a wall of grey stone that keeps the boats safe while storms pass over the bay"
    docs = spark.createDataFrame([(1, "READ THIS " + question.upper() + " AGAIN"), (2, question.title()), (3, "NOTHING OF " * 20)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(8, question)], "item_id long, text string")
    found = {r["doc_id"]: r["verbatim"] for r in decontamination.contaminated(docs, benchmark).collect()}
    assert found == {1: True, 2: True}


def test_short_questions_are_found(spark):
    # Made-up questions of twelve words, of many numbers, and without a word.
    questions = ["Which of the two rivers near the old mill runs faster today?", "Add 3, 14, 15, 92, 65 and 35 to Bob.", "?"]
    docs = [(n, f"Some words before. {q} And some words after.") for n, q in enumerate(questions)]
    docs.append((3, "Some words. Which of the two rivers near the old mill is it? 3, 14, 15 and more."))
    benchmark = spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")
    found = decontamination.contaminated(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    assert {r["doc_id"]: (r["item_ids"], r["verbatim"]) for r in found} == {0: ([0], True), 1: ([1], True)}


def test_quality_rules(spark, documents):
    good = " ".join(f"word{n}" for n in range(80))
    rows = [(1, good, "a"), (2, "too short", "a"), (3, "again and " * 60, None), (4, good.replace(" ", "%%% "), "b"), (5, None, None)]
    found = {r["doc_id"]: r for r in quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert [found[n]["kept"] for n in range(1, 6)] == [True, False, False, False, False]
    assert [found[n]["base_failed"] for n in range(1, 6)] == [False, True, True, False, True]
    assert quality_rules.measure("a b c a b c x") == (7, 7, 0, 1, 0, 6)
    assert quality_rules.judge(documents.limit(0)).count() == 0


def test_page_text():
    model = html_text.train(html_text.PAGES)
    text = "A long enough sentence about boats &amp; harbours, written only for this test. " * 3
    page = f"<nav><a href=x>Home</a></nav><article><h1>Title</h1><p>{text}<b>bold</b>\n word<p>Two</article><footer>(c) me</footer>"
    plain = text.replace("&amp;", "&")
    assert html_text.main_text(page, model) == f"Title\n{plain}bold word\nTwo"
    assert html_text.main_text(None, model) == html_text.main_text("", model) == ""


@pytest.mark.parametrize("block, kept", [
    ("<p><a href=x>A whole paragraph in one link</a></p>", "A whole paragraph in one link"),
    ("<ul><li><a href=x>One</a></li><li><a href=y>Two</a></li></ul>", "One\nTwo"),
    ('<p id="search-results">These were the results.</p>', "These were the results."),
    ('<div class="comments"><p>I like it.</p></div>', ""), ("<nav><a href=x>Next</a></nav>", "")])
def test_articles_keep_links_and_lose_furniture(block, kept):
    text = "A long enough sentence about boats and harbours, written only for this test. " * 3
    page = f"<body><nav><ul><li><a href=x>Home</a></ul></nav><article><h1>Title</h1><p>{text}</p>{block}<p>{text}</p></article><footer>(c) me</footer>"
    expected = "\n".join(part for part in ("Title", text.strip(), kept, text.strip()) if part)
    assert html_text.main_text(page, html_text.train(html_text.PAGES)) == expected


def test_unseen_labelled_pages():
    model, right = html_text.train(html_text.PAGES), 0
    for number in range(1000, 1200):
        page = html_text.Page(labelled_page(number))
        content = html_text.marginals(page, html_text.looks(page), *model)[0] > 0.5
        with_text = [at for at, _, text in page.pieces if text.strip()]
        right += (content == html_text.labels_of(page))[with_text].all()
    assert right >= 180


@pytest.mark.parametrize("start, end", [
    ("<html><head><title>Name</title><meta charset=utf-8><body>", ""), ("<head><title>Name</title><noscript><p>No</p></noscript>", ""),
    ("<body><div><button>Buy</div>", ""), ("<body><div><select><option>One</div>", ""), ("<body><div><iframe src=x></div>", ""),
    ("<body><div><object><object></object>Old</object></div>", "<div><button><div>Buy</div> now</button></div>")])
def test_unclosed_hidden_elements_end(start, end):
    text = "A long enough sentence about boats and harbours, written only for this test. " * 3
    page = html_text.Page(f"{start}<article><p>{text}</p></article>{end}")
    assert "".join(piece for _, _, piece in page.pieces).strip() == text.strip()


def test_toxic_words_of_a_rare_language_are_learned():
    # Texts and "insults" are made up. Few toxic texts are in the second language, whose insults share only a beginning.
    rng = random.Random(5)
    filler = ["".join(rng.choices("aeioklmnrst", k=6)) for _ in range(300)]

    def text(*more):
        return " ".join(rng.choices(filler, k=40) + list(more))

    clean, common = [text() for _ in range(900)], [text("vexbrute") for _ in range(190)]
    rare = [text("zugrimm" + "".join(rng.choices("aeiou", k=3))) for _ in range(10)]
    texts = clean + common + rare
    y = np.array([0] * 900 + [1] * 200)
    toxic, ordinary, curve = toxicity.fit(texts, y, np.ones(len(y)))
    distance = toxicity.CompressionDistance(toxic, ordinary)
    odds = [np.append(toxicity.features(t, distance), 1) @ curve for t in (text("zugrimmyyy"), text("vexbrute"), text())]
    assert odds[0] > 0 and odds[1] > 0 > odds[2]
