"""Removal of lines that many documents repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from staykit.session import pin, scratch_path

ASCII_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# The occurrences of one line are counted in this many groups of documents.
SLICES = 64


def text_lines(text: Column) -> Column:
    """The lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """A line without ASCII white space at its ends and with A-Z in lower case."""
    bare = F.btrim(line, F.lit(ASCII_SPACE))
    plain = F.length(bare) == F.octet_length(bare)
    return F.when(plain, F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def line_keep_bitmaps(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Which lines to keep of each document that loses any: ``(doc_id, text_hash, keep)``.

    A line of at least ``min_chars`` code points found in at least ``min_docs``
    documents is kept only in the largest ``doc_id`` that holds it.  ``keep`` is
    an array of 64-bit words, a set bit for each line to keep; lines beyond its
    end are kept.  Only hashes travel: occurrences are partitioned by ranges of
    line hash and sorted by document and position; going through them in that order, the first
    of each document counts, and the first of all is the one to keep.  A run is cut into slices of documents, so a
    line that a third of all documents repeat is spread over many tasks.

    Rows without ``doc_id`` neither count nor lose lines.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "line-hashes")
    (docs.where("doc_id is not null and text is not null")
     .select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(text_lines(F.col("text"))).alias("pos", "line"))
     .where(F.length("line") >= min_chars)
     .select("doc_id", "text_hash", "pos", line_key(F.col("line")).alias("key"))
     .where(F.length("key") >= min_chars)
     .select(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"), "doc_id", "text_hash", "pos")
     .write.parquet(path))
    seen = spark.read.parquet(path)
    runs = (seen.select("h1", "h2", F.expr(f"pmod(xxhash64(doc_id), {SLICES})").alias("slice"), "doc_id", "pos")
            .repartitionByRange("h1", "h2", "slice"))
    in_order = Window.partitionBy("h1", "h2", "slice").orderBy(F.desc("doc_id"), "pos")
    firsts = runs.withColumn("before", F.lag("doc_id").over(in_order)).where("before is null or before <> doc_id")
    # Pinned, so that the join below shuffles both of its sides and can split a line that is everywhere.
    repeated = pin(firsts.groupBy("h1", "h2").agg(F.max("doc_id").alias("keeper"), F.count("*").alias("n"))
                   .where(F.col("n") >= min_docs).drop("n"))
    word = F.expr("cast(pos div 64 as int)").alias("word")
    bits = (seen.join(repeated, ["h1", "h2"]).where("doc_id < keeper")
            .groupBy("doc_id", "text_hash", word)
            .agg(F.expr("~bit_or(shiftleft(1L, cast(pos % 64 as int)))").alias("bits")))
    words = F.map_from_entries(F.collect_list(F.struct("word", "bits")))
    return (bits.groupBy("doc_id", "text_hash").agg(words.alias("words"), F.max("word").alias("last"))
            .select("doc_id", "text_hash",
                    F.expr("transform(sequence(0, last), w -> coalesce(try_element_at(words, w), -1L))").alias("keep")))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """``docs`` with repeated lines removed from ``text``, and ``n_lines`` and ``n_dropped``.

    See ``line_keep_bitmaps`` for which lines go.  All rows and other columns
    stay; existing ``n_lines`` and ``n_dropped`` columns are replaced.  A
    null text becomes the empty text with one line.
    """
    names = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    maps = line_keep_bitmaps(docs, min_chars, min_docs).toDF("map_id", "map_hash", "keep")
    rows = docs.select(F.struct(*names).alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"), "text")
    lines = (rows.join(maps, (rows["doc_id"] == maps["map_id"]) & (rows["text_hash"] == maps["map_hash"]), "left")
             .select("row", "keep", text_lines(F.col("text")).alias("lines")))
    kept = F.expr("""case when keep is null then lines else filter(lines, (line, i) ->
        i div 64 >= size(keep) or (shiftrightunsigned(keep[cast(i div 64 as int)], i % 64) & 1L) = 1L) end""")
    return (lines.withColumn("kept", kept)
            .select("row.*", F.concat_ws("\n", "kept").alias("text"), F.size("lines").cast("long").alias("n_lines"),
                    (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"))
            .select(*[c for c in docs.columns if c not in ("n_lines", "n_dropped")], "n_lines", "n_dropped"))
