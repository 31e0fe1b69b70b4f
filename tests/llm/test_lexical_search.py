"""Ball-tree search against scoring every document, on small texts made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from spendlens.llm import lexical_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms_of(text):
    return Counter(TERM.findall((text or "").translate(CAPITALS)))


def brute_force(documents, queries, top):
    held = [(d, terms_of(t)) for d, t in documents if terms_of(t) and d is not None]
    total = sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    found = []
    for item, text in queries:
        weights = {t: math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df[t] + 1))) for t in terms_of(text)}
        scores = []
        for document, counts in held:
            length = 10 + 90 * sum(counts.values()) * len(held) // total
            score = sum(w * (1_000_000_000 * counts[t] // (1000 * counts[t] + 8 * length)) for t, w in weights.items() if t in counts)
            if score > 0:
                scores.append((-score, document))
        found += [(item, rank, d, -s) for rank, (s, d) in enumerate(sorted(scores)[:top], 1)]
    return found


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéß09", k=rng.randint(1, 5))) for _ in range(300)]
    rows = [None, "", "--- !", "É é ß", "one", "ONE-one_one", "x" * 50_000, " ".join(words) * 40]
    rows += [" ".join(rng.choices(words[:rng.randint(5, 300)], k=rng.randint(1, 80))) for _ in range(600)]
    return rows + rows[20:60]


def test_equals_scoring_every_document(spark, texts, monkeypatch):
    documents = [(n, t) for n, t in enumerate(texts)]
    queries = [(7, texts[30]), (8, texts[31] + " " + texts[90]), (9, "one é nowhere"), (10, None), (11, "nowhere"), (12, texts[7])]
    # `length` and `terms` clash with columns of the index.
    table = spark.createDataFrame([(d, t, 1, "x") for d, t in documents], "doc_id long, text string, length int, terms string")
    index = lexical_search.indexed(table.repartition(3))
    asked = spark.createDataFrame(queries, "item_id long, text string")
    expected = brute_force(documents, queries, 10)
    assert sorted(map(tuple, lexical_search.ranked(index, asked).collect())) == expected
    # Queries in several groups, searched one after the other.
    assert sorted(map(tuple, lexical_search.ranked(index, asked, query_terms=40).collect())) == expected


def test_bounds_hold_and_leaves_are_left_out(texts):
    import numpy as np
    import pandas as pd

    topics = [" ".join(random.Random(n % 8).choices(["%s%d" % ("abcdefgh"[n % 8], k) for k in range(60)], k=40)) for n in range(800)]
    rows = pd.concat(lexical_search._indexed([pd.DataFrame({"id": range(800), "text": topics})]))
    vocabulary = np.unique(np.concatenate(rows["terms"].tolist()))
    tree = lexical_search._Tree(rows, vocabulary, 800, int(rows["length"].sum()))
    terms = np.searchsorted(vocabulary, lexical_search._hashes(lexical_search.term_counts(topics[3])))
    query = lexical_search._Query(0, terms, np.arange(1, len(terms) + 1), 5)
    space = np.zeros(len(vocabulary), np.int64)
    space[terms] = query.weights
    scores = np.add.reduceat(space[tree.terms] * tree.impacts, tree.starts[:-1])
    for level, span in enumerate([lexical_search.LEAF, lexical_search.LEAF * lexical_search.FAN]):
        best = np.maximum.reduceat(scores, np.arange(0, 800, span))
        assert (tree._bounds(query, level, 0, len(best)) >= best).all()
    assert tree.search(query, np.zeros(len(vocabulary), np.int64)) < len(tree.levels[0][0]) / 2
    assert sorted((-s, -d) for s, d in query.best) == sorted(zip((-scores).tolist(), rows["id"]))[:5]


def test_empty_tables_and_missing_ids(spark):
    documents = spark.createDataFrame([(None, "one two"), (3, "two"), (3, "two")], "doc_id long, text string")
    queries = spark.createDataFrame([(None, "two"), (1, "two"), (1, "two")], "item_id long, text string")
    found = lexical_search.ranked(lexical_search.indexed(documents), queries).collect()
    assert sorted((r["item_id"] or 0, r["rank"], r["doc_id"]) for r in found) == [(0, 1, 3), (0, 2, 3), (1, 1, 3), (1, 2, 3)]
    for docs, asked in ((documents.limit(0), queries), (documents, queries.limit(0))):
        assert lexical_search.ranked(lexical_search.indexed(docs), asked).count() == 0
