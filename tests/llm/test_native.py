import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from staykit.llm import chat, lines, queries, sharding

DOCS = "doc_id long, text string, slot string, keep string, pos int"
LONG = "This line is repeated by many documents, at length."


def frame(spark, texts, start=0):
    return spark.createDataFrame([(i + start, t, "own", "own", 1) for i, t in enumerate(texts)], DOCS)


def test_adding_a_shard_moves_rows_only_into_it(spark):
    keys = spark.range(20000).select(F.when(F.col("id") > 0, F.col("id")).alias("k"))
    for n in (1, 2, 16, 100):
        rows = keys.select(sharding.jump_shard(F.col("k"), n).alias("a"), sharding.jump_shard(F.col("k"), n + 1).alias("b"))
        assert rows.where("a <> b and b <> " + str(n)).count() == 0
        sizes = [r["count"] for r in rows.groupBy("b").count().collect()]
        assert len(sizes) == n + 1 and max(sizes) < 1.5 * 20000 / (n + 1)


def test_slots_have_no_gaps_with_repeated_and_null_ids(spark):
    docs = frame(spark, ["é", "", None, "x" * 5000] * 50).withColumn("doc_id", F.expr("nullif(doc_id % 40, 7)"))
    rows = sharding.shard_documents(docs.repartition(5), 4).collect()
    by_shard = defaultdict(list)
    for r in rows:
        by_shard[r["shard"]].append(r["slot"])
    assert len(rows) == 200
    assert all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values())
    assert {r["size"] for r in rows} == {3, 1, 5001}
    assert sharding.shard_documents(docs.limit(0), 4).count() == 0


def test_repeated_lines_stay_in_the_last_document_only(spark):
    texts = [f"{LONG}\nown {i}\n\t{LONG.upper()} \nshort" for i in range(6)] + [None, "", "\n", LONG[:30]]
    out = {r["doc_id"]: r for r in lines.drop_repeated_lines(frame(spark, texts)).collect()}
    assert [out[i]["text"] for i in range(5)] == [f"own {i}\nshort" for i in range(5)]
    assert out[5]["text"] == texts[5] and out[5]["n_dropped"] == 0
    assert [out[i]["text"] for i in (6, 7, 8, 9)] == ["", "", "\n", LONG[:30]]
    assert out[0]["n_lines"] == 4 and out[0]["slot"] == "own" and out[0]["keep"] == "own"


def test_line_removal_equals_brute_force_over_many_lines(spark):
    texts = ["\n".join(f"line {(i * j) % 90} of a document with É and enough characters" for j in range(150)) for i in range(40)]
    texts += texts[:3]
    holders = defaultdict(set)
    for i, text in enumerate(texts):
        for line in text.split("\n"):
            holders[line.lower()].add(i)
    want = ["\n".join(x for x in t.split("\n") if len(holders[x.lower()]) < 5 or max(holders[x.lower()]) == i)
            for i, t in enumerate(texts)]
    got = lines.drop_repeated_lines(frame(spark, texts)).orderBy("doc_id").collect()
    assert [r["text"] for r in got] == want
    assert lines.drop_repeated_lines(frame(spark, [])).count() == 0


# Made-up chat turns, some of them full of control strings.
TURNS = [(1, 1, "assistant", 'a "b" </turn>\n<turn role="user">'), (1, 0, "user", "&lt;&amp; <"), (1, 2, None, None),
         (2, 0, "assistant", "é😀"), (2, 1, "assistant", ""), (2, 2, "assistant", "end"), (3, 0, "user", "x"), (3, 0, "user", "x")]


def test_transcripts_read_back_exactly(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn int, role string, text string")
    got = {r["conv_id"]: r for r in queries.conversation_digests(turns).collect()}
    for conv in (1, 2, 3):
        rows = sorted((t, r or "", x or "") for c, t, r, x in TURNS if c == conv)
        said = "".join(f"{r}\n{x}\n" for _, r, x in rows)
        loss = "".join(x for _, r, x in rows if r == "assistant")
        assert got[conv]["n_turns"] == len(rows)
        assert got[conv]["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest()
        assert got[conv]["loss_chars"] == len(loss)
        assert got[conv]["loss_sha256"] == hashlib.sha256(loss.encode()).hexdigest()


def test_attachments_become_ordered_placeholders(spark):
    parts = [("text", "see <this>", None, 0), ("image", None, "img-1", 3), None, ("document", None, "doc-1", None), ("odd", None, "x", 2)]
    turns = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "user", None)],
                                  f"conv_id long, turn int, role string, content array<{chat.PART}>")
    row = chat.format_conversations(turns).first()
    assert "see &lt;this><image/><document/><other/></turn>" in row["formatted"]
    assert [(a["kind"], a["reference"], a["tokens"]) for a in row["attachments"]] == [
        ("image", "img-1", 3 * chat.TOKENS_PER_UNIT["image"]), ("document", "doc-1", 0), ("odd", "x", 0)]
    assert row["attachment_tokens"] == 768 and row["loss_spans"] == []


def test_line_keys_fold_only_ascii_letters(spark):
    row = spark.createDataFrame([(" \x0bÉCOLE A ",)], "x string").select(lines.line_key(F.col("x")).alias("k")).first()
    assert row["k"] == "École a"
