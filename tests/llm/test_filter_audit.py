from itertools import permutations

import regex

from staykit.llm.filter_audit import audit_filter_orders


def verdicts(docs):
    """The filters that each document fails, worked out one document at a time."""
    out = []
    for doc_id, text, *_ in docs:
        text = text or ""
        words = regex.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A"} if len(words) < 100 else set()
        fails |= {"B"} if 100 * len(set(words)) < 80 * len(words) else set()
        fails |= {"C"} if 100 * len(regex.findall("[A-Z]", text)) > 10 * len(text) else set()
        fails |= {"D"} if regex.search(r"[#$%&*|]", text) else set()
        repeat = doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, *_ in docs)
        out.append(fails | {"E"} if repeat else fails)
    return out


def test_every_order_equals_a_replay_of_the_filters(spark):
    many = " ".join(f"word{i}" for i in range(120))
    texts = [many, many, many + " $", "SHOUTING " * 130, "SHOUTING " * 130, "a b", None, "", "a\xa0b\x85c d " * 40,
             many.upper(), many.upper() + "|", "x" * 30000, "é" * 10 + "A", many + "\n", "a a a a b"]
    docs = [(i, t, ("en", "fr", None, "")[i % 4], "own") for i, t in enumerate(texts)]
    docs += [(1, many, "fr", "own"), (None, many, "en", "own"), (0, many, "en", "own"), (40, many, "de", "own")]
    labels = [(0, 1, 0), (1, 1, 1), (3, 0, 1), (4, 1, None), (9, None, 1), (10, 1, 0), (99, 1, 1), (None, 1, 1)]
    got = audit_filter_orders(spark.createDataFrame(docs, "doc_id long, text string, lang string, mask string"),
                              spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    rows = {(r["part"], r["filter_order"], r["step"]): r for r in got.collect()}
    fails = verdicts(docs)
    good, toxic = ({i for i, *marks in labels if marks[k] == 1 and i is not None} for k in (0, 1))
    parts = {d[2] or "" for d in docs}
    assert len(rows) == got.count() == len(parts) * 120 * 5
    removals = {}
    for part in parts:
        mine = [(d[0], f) for d, f in zip(docs, fails) if (d[2] or "") == part]
        for order in permutations("ABCDE"):
            left = mine
            for step, letter in enumerate(order, 1):
                gone = [i for i, f in left if letter in f]
                left = [(i, f) for i, f in left if letter not in f]
                r = rows[part, "".join(order), step]
                assert (r["kept"], r["removed"]) == (len(left), len(gone))
                assert r["redundant"] == sum(letter in f for _, f in mine) - len(gone)
                assert r["unique_fails"] == sum(f == {letter} for _, f in mine)
                assert (r["good_lost"], r["toxic_lost"]) == (sum(i in good for i in gone), sum(i in toxic for i in gone))
                removals[part, letter] = removals.get((part, letter), 0) + len(gone)
    assert all(r["shapley"] == removals[r["part"], r["filter_order"][r["step"] - 1]] for r in rows.values())


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filter_orders(docs, labels).count() == 0
