import random

from pyspark.sql import functions as F

from staykit.llm import fingerprints as fp

# Made-up sentences.
SENTENCES = [f"Sentence {i} says {i * 7919 % 1000} things." for i in range(400)]


def texts_to_sums(spark, texts):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    return [r["v"] for r in rows.select("i", fp.fingerprint(F.col("text")).alias("v")).orderBy("i").collect()]


def test_order_of_paragraphs_and_empty_lines_do_not_matter(spark):
    long = "\n".join(SENTENCES * 50)
    a, b, c, d, e, none, empty, twice, many, other = texts_to_sums(spark, [
        "x y. z\nsecond\nthird", "third\n\nx y. z\nsecond\n", "third second\nx y. z", long, "\n".join(reversed(SENTENCES * 50)),
        None, "\n\n", "third\nthird", "same\n" * 4096, "else\n" * 4096])
    assert a == b and d == e and none == empty == [0] * len(a)
    assert len({tuple(v) for v in (a, c, d, none, twice, many, other)}) == 7


def test_paragraphs_can_be_added_and_taken_out(spark):
    rng = random.Random(3)
    rows = []
    for _ in range(60):
        kept, gone, new = ("\n".join(rng.choices(SENTENCES + [""], k=rng.randrange(9))) for _ in range(3))
        rows.append((kept, gone, new, kept + "\n" + gone, kept + "\n" + new))
    sums = spark.createDataFrame(rows, "kept string, gone string, new string, old string, edited string").select(
        *[fp.fingerprint(F.col(c)).alias(c) for c in ("kept", "gone", "new", "old", "edited")])
    same = fp.add(fp.subtract(F.col("old"), F.col("gone")), F.col("new")) == F.col("edited")
    assert sums.where(same).count() == 60
    assert sums.where(fp.subtract(F.col("old"), F.col("gone")) == F.col("kept")).count() == 60


def test_likeness_tells_how_many_sentences_are_shared(spark):
    rows = [("\n".join(SENTENCES[:200]), "\n".join(SENTENCES[200 - k:400 - k]), k / 200) for k in (0, 50, 100, 150, 200)]
    rows += [("", None, 1.0), ("a", "", 0.0), (" ".join(SENTENCES[:200]), " ".join(SENTENCES[50:250]), 0.75)]
    got = spark.createDataFrame(rows, "a string, b string, share double").select(
        fp.fingerprint(F.col("a")).alias("a"), fp.fingerprint(F.col("b")).alias("b"), "share").select(
        "share", fp.likeness(F.col("a"), F.col("b")).alias("near"), fp.likeness(F.col("a"), F.col("a")).alias("self"))
    for r in got.collect():
        assert abs(r["near"] - r["share"]) < 0.25 and 0 <= r["near"] <= 1 and r["self"] == 1
        assert r["share"] < 1 or r["near"] == 1


def test_a_fingerprint_reads_back_from_its_digits(spark):
    row = spark.createDataFrame([("one. two\nthree",)], "t string").select(fp.fingerprint(F.col("t")).alias("v")).select(
        "v", fp.as_text(F.col("v")).alias("digits")).first()
    assert [int(row["digits"][i:i + 15], 16) for i in range(0, len(row["digits"]), 15)] == row["v"]
