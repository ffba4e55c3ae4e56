"""What each text filter removes, for every order in which the filters can be applied."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from staykit.session import pin

ASCII_SPACE = r"[\x20\x09-\x0D]+"

# Letter of the filter that rejects repeated texts. Its verdict depends on the other documents.
REPEATED = "E"


def text_failures(text: Column) -> dict[str, Column]:
    """When a text fails each filter that looks at the text alone."""
    words = F.filter(F.split(text, ASCII_SPACE), lambda w: w != "")
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {"A": F.size(words) < 100,
            "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
            "C": 100 * capitals.cast("long") > 10 * F.length(text),
            "D": text.rlike(r"[#$%&*|]")}


def mask_cells(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """How many documents fail which filters: ``(part, mask, n, good, toxic)``.

    Bit 0 of ``mask`` stands for filter A, bit 1 for B and so on; ``good`` and ``toxic`` count the documents that
    ``labels`` marks so.  Equal texts fail the same text filters, so of each group of them only the number of
    rows and how many of those have the smallest ``doc_id`` matter.  The groups are counted before they are
    shuffled, and no document is looked up.
    """
    text = F.coalesce("text", F.lit(""))
    bits = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(text_failures(text).values())), F.lit(0))
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    group = ["h1", "h2", "part", "mask", "good", "toxic"]
    rows = (docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                        F.xxhash64(text).alias("h1"), F.xxhash64(F.lit(1), text).alias("h2"), bits.alias("mask"))
            .join(marks, "doc_id", "left").na.fill(0, ["good", "toxic"])
            .groupBy(*group, "doc_id").agg(F.count("*").alias("n")))
    numbered = F.col("doc_id").isNotNull()
    groups = rows.groupBy(*group).agg(F.sum("n").alias("n"), F.min(F.when(numbered, F.struct("doc_id", "n"))).alias("least"),
                                      F.sum(F.when(~numbered, F.col("n")).otherwise(0)).alias("unnumbered"))
    head = F.min("least.doc_id").over(Window.partitionBy("h1", "h2"))
    firsts = F.col("unnumbered") + F.when(F.col("least.doc_id") == F.col("head"), F.col("least.n")).otherwise(0)
    repeat = 1 << (ord(REPEATED) - ord("A"))
    return (groups.withColumn("head", head)
            .select("part", "good", "toxic", F.inline(F.array(
                F.struct(F.col("mask"), firsts.alias("n")),
                F.struct((F.col("mask") + repeat).alias("mask"), (F.col("n") - firsts).alias("n")))))
            .where("n > 0").groupBy("part", "mask")
            .agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"),
                 F.sum(F.col("n") * F.col("toxic")).alias("toxic")))


# Each level puts one more filter behind every prefix of an order.  A row follows the documents that fail the filters
# in ``mask``; ``applied`` holds the filters before this step, ``bit`` the filter of this step.
FILTER_STEPS_SQL = """
WITH RECURSIVE filters AS (
  SELECT CAST(shiftleft(1, i) AS INT) AS own, substr({letters}, i + 1, 1) AS letter
  FROM (SELECT explode(sequence(0, length({letters}) - 1)) AS i)
), steps (mask, prefix, applied, bit) AS (
  SELECT DISTINCT mask, CAST('' AS STRING), 0, 0 FROM {cells}
  UNION ALL
  SELECT mask, concat(prefix, letter), applied | bit, own FROM steps JOIN filters ON ((applied | bit) & own) = 0
)
SELECT part, prefix,
       sum(if((mask & (applied | bit)) = 0, n, 0)) AS kept,
       sum(if((mask & applied) = 0 AND (mask & bit) <> 0, n, 0)) AS removed,
       sum(if((mask & applied) <> 0 AND (mask & bit) <> 0, n, 0)) AS redundant,
       sum(if(mask = bit, n, 0)) AS unique_fails,
       sum(if((mask & applied) = 0 AND (mask & bit) <> 0, good, 0)) AS good_lost,
       sum(if((mask & applied) = 0 AND (mask & bit) <> 0, toxic, 0)) AS toxic_lost
FROM steps JOIN {cells} USING (mask) WHERE prefix <> '' GROUP BY part, prefix
"""


def audit_filter_orders(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """One row for each ``part``, order of the five filters and step in that order.

    A text fails A with fewer than 100 words, B when fewer than 80 % of its words differ, C when more than 10 % of
    its characters are capitals A-Z, D when it holds one of ``#$%&*|``, and E when a document with a smaller
    ``doc_id`` has the same text.  ``kept`` documents are left after the step and ``removed`` ones go in it;
    ``redundant`` ones fail its filter but went earlier, ``unique_fails`` fail no other filter.  ``good_lost``
    and ``toxic_lost`` are the removed ones of good quality and the toxic ones, by ``labels``.  ``shapley`` sums what the
    filter removes over all orders: divided by their number, it is the filter's fair share.

    Null texts count as empty and a null ``part`` as the empty string.  Rows without ``doc_id`` are never repeats; nor
    are repeated rows of the first document with a text.  Other columns are ignored, and no documents give no rows.
    """
    cells = pin(mask_cells(docs, labels, part))
    letters = "".join(text_failures(F.lit(""))) + REPEATED
    steps = pin(docs.sparkSession.sql(FILTER_STEPS_SQL, cells=cells, letters=letters))
    orders = steps.where(F.length("prefix") == len(letters)).select(F.col("prefix").alias("filter_order")).distinct()
    rows = orders.select("filter_order", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))).alias("step")).withColumn(
        "prefix", F.expr("left(filter_order, step)")).join(steps, "prefix")
    letter = F.substring("prefix", -1, 1)
    return rows.select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost",
                       "toxic_lost", F.sum("removed").over(Window.partitionBy("part", letter)).alias("shapley"))
