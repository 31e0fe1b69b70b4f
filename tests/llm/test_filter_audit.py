"""Filter interactions against applying every order, on small texts made up for the tests."""

import re
from itertools import permutations

from spendlens.llm import filter_audit

WORD = re.compile("[^\x20\x09-\x0d]+")
LONG = " ".join(f"w{n}" for n in range(220))
# (doc_id, text, lang, quality, toxic); the texts are invented.
ROWS = [
    (5, LONG, "en", 1, 0), (3, LONG, "en", 0, 1), (9, LONG, "de", 1, 1), (3, LONG, "en", None, None),
    (1, "short", "en", 1, 0), (2, "short", None, 1, 0), (4, None, "en", 0, 0), (6, "", "de", None, 1),
    (7, "same same same same " * 60, "en", 1, 0), (8, "SHOUT " + LONG.upper(), "de", 0, 0),
    (10, LONG + " #", "en", 1, 0), (11, "shorter", "en", 0, 1), (12, "shor", "en", 1, 0), (None, "short", "en", None, None),
    (13, "x" * 300_000, "en", 1, 0), (14, "x" * 299_999 + "y", "en", 1, 0), (15, "x" * 300_000, "en", 0, 0),
]


def failures(row, rows):
    id, text, words = row[0], row[1] or "", WORD.findall(row[1] or "")
    found = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
             "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search("[#$%&*|]", text)),
             "E": id is not None and any(o[0] is not None and o[0] < id and (o[1] or "") == text for o in rows)}
    return "".join(k for k, bad in found.items() if bad)


def tables(spark, rows):
    # `id`, `part` and `n` clash with names that the operator uses itself.
    documents = spark.createDataFrame([(r[0], r[1], r[2], 1, "p", 0) for r in rows],
                                      "doc_id long, text string, lang string, id int, part string, n int")
    labels = {r[0]: r[3:5] for r in reversed(rows) if r[0] is not None}
    given = [(d, *v) for d, v in labels.items()]
    return documents.repartition(4), spark.createDataFrame(given + given[:2], "doc_id long, quality int, toxic int"), labels


def test_every_order_equals_applying_the_filters(spark):
    documents, labels, marks = tables(spark, ROWS)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in filter_audit.interaction_audit(documents, labels).collect()}
    judged = [(r[2] or "", failures(r, ROWS), *marks.get(r[0], (None, None))) for r in ROWS]
    orders = ["".join(p) for p in permutations("ABCDE")]
    removed = {}
    for part in ("", "de", "en"):
        mine = [j for j in judged if j[0] == part]
        for order in orders:
            left = mine
            for step, letter in enumerate(order, 1):
                gone = [j for j in left if letter in j[1]]
                left = [j for j in left if letter not in j[1]]
                removed[part, letter] = removed.get((part, letter), 0) + len(gone)
                expected = (len(left), len(gone), sum(letter in j[1] for j in mine) - len(gone), sum(j[1] == letter for j in mine),
                            sum(j[2] == 1 for j in gone), sum(j[3] == 1 for j in gone))
                assert found[part, order, step][:6] == expected
    assert len(found) == 3 * 120 * 5
    assert all(values[6] == removed[part, order[step - 1]] for (part, order, step), values in found.items())


def test_copies_are_found_across_ranges_and_small_tries(spark, monkeypatch):
    rows = [(n, f"common beginning {n % 7} " * 20, "en", 0, 0) for n in range(200)]
    documents, _, _ = tables(spark, rows)
    found = {r["id"]: r["failed"] for r in filter_audit.failed_filters(documents).collect()}
    assert all(("E" in found[n]) == (n >= 7) for n in range(200))


def test_tries_are_dropped_between_keys_only():
    import pandas as pd

    keys = [k for k in "aabbbccd" for _ in range(2)]
    rows = pd.DataFrame({"id": range(16), "part": "", "failed": "", "head": keys, "tail": 0, "text": [k * 9 for k in keys]})
    whole = filter_audit.TRIE_CHARS
    try:
        filter_audit.TRIE_CHARS = 10
        found = pd.concat(filter_audit._compared(rows.iloc[n:n + 3] for n in range(0, 16, 3)))
    finally:
        filter_audit.TRIE_CHARS = whole
    first = rows.groupby("text")["id"].transform("min")
    assert dict(zip(found["id"], found["failed"])) == {i: "E" * (i > f) for i, f in zip(rows["id"], first)}


def test_empty_table(spark):
    documents, labels, _ = tables(spark, ROWS)
    assert filter_audit.interaction_audit(documents.limit(0), labels.limit(0)).count() == 0
