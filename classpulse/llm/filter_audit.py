"""What each quality filter removes, depending on the order of the filters.

Five filters fail a text:

- A: it has under 100 words;
- B: under 80 % of its words are different ones;
- C: over 10 % of its characters are capitals A-Z;
- D: it holds one of ``#$%&*|``;
- E: it equals the text of a document with a smaller id, in the whole table.

A document's failures are five bits, so a part of the table (its documents of
one language) is fully described by how many documents, good documents and
toxic documents each of the 32 masks has. Every such cell is folded over all
120 orders of the filters: where it is removed, and what the later filters then
no longer have to remove. The cells' 600 weighted results are added up by
position. Documents are shuffled as a digest of their text, never as texts.

Defined results: a null text is empty, a null language is ''; an empty text
fails A only, and E if another empty text comes before it; rows that repeat a
document's id and text are copies of it and fail E; a document has a label if
any of its rows in labels has it; an empty table gives no rows; other columns
are not read.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from classpulse.sources.tables import read_table

FILTERS = "ABCDE"
MIN_WORDS, DISTINCT_PERCENT, CAPITAL_PERCENT = 100, 80, 10
CAPITALS, WHITE_SPACE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "\t\n\x0b\x0c\r"
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]


def text_failures(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, part, digest of the text, and the mask of the filters A to D that it fails."""
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(F.translate(text, WHITE_SPACE, " " * len(WHITE_SPACE)), " "), "")
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"), words.alias("words"))
    n_words, n_capitals = F.size("words"), F.length("text") - F.length(F.translate("text", CAPITALS, ""))
    fails = [n_words < MIN_WORDS, 100 * F.size(F.array_distinct("words")) < DISTINCT_PERCENT * n_words,
             100 * n_capitals > CAPITAL_PERCENT * F.length("text"), F.col("text").rlike("[#$%&*|]")]
    mask = sum((F.when(fail, 1 << bit).otherwise(0) for bit, fail in enumerate(fails)), F.lit(0))
    return rows.select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), mask.alias("mask"))


def mask_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents, good ones and toxic ones by part and mask of failed filters."""
    marks = labels.groupBy("doc_id").agg(F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
                                         F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"))
    kind = ["part", "mask", "good", "toxic"]
    marked = text_failures(docs).join(marks, "doc_id", "left").fillna(False, ["good", "toxic"])
    # Copies shrink to one row per text and kind before the first of each text is sought.
    texts = marked.groupBy("digest", *kind).agg(F.count("*").alias("n"), F.min("doc_id").alias("first"))
    original = (F.col("first") == F.min("first").over(Window.partitionBy("digest"))).cast("long")
    split = F.array(F.struct(F.col("mask"), F.col("original").alias("n")),
                    F.struct((F.col("mask") + (1 << FILTERS.index("E"))).alias("mask"), (F.col("n") - F.col("original")).alias("n")))
    rows = texts.withColumn("original", original).select("part", "good", "toxic", F.inline(split))
    return rows.where("n > 0").groupBy("part", "mask").agg(
        F.sum("n").alias("n"), *[F.sum(F.when(F.col(c), F.col("n")).otherwise(0)).alias(c) for c in ("good", "toxic")])


def _fold(order: Column) -> Column:
    """What happens to a cell at each step of one order: the six counts per step."""
    nothing = F.lit(0).cast("long")

    def step(state: Column, bit: Column) -> Column:
        fails = F.col("mask").bitwiseAND(bit) != 0
        here = fails & state["alive"]

        cases = [(state["alive"] & ~fails, "n"), (here, "n"), (fails & ~state["alive"], "n"), (F.col("mask") == bit, "n"),
                 (here, "good"), (here, "toxic")]
        counts = F.struct(*[F.when(case, F.col(weight)).otherwise(nothing).alias(c) for c, (case, weight) in zip(COUNTS, cases)])
        return F.struct((state["alive"] & ~fails).alias("alive"), F.concat(state["steps"], F.array(counts)).alias("steps"))

    steps = "array<struct<" + ",".join(f"{c}:bigint" for c in COUNTS) + ">>"
    start = F.struct(F.lit(True).alias("alive"), F.expr(f"cast(array() as {steps})").alias("steps"))
    return F.aggregate(order, start, step, lambda state: state["steps"])


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per part, order of the filters and step: documents kept after the step,
    removed by it, failing its filter but removed earlier, failing its filter
    only, good and toxic ones removed, and what the filter removes over all orders.

    docs: (doc_id, text, lang); labels: (doc_id, quality, toxic).
    """
    orders = ["".join(o) for o in permutations(FILTERS)]
    bits = F.array(*[F.array(*[F.lit(1 << FILTERS.index(f)) for f in order]) for order in orders])
    plan = docs.sparkSession.range(1).select(bits.alias("orders"))  # one row of 120 orders
    cells = mask_cells(docs, labels).crossJoin(F.broadcast(plan)).select("part", F.flatten(F.transform("orders", _fold)).alias("steps"))
    # At most 32 cells a part meet here.
    total = F.aggregate(F.slice("cells", 2, 32), F.col("cells")[0]["steps"], lambda sums, cell: F.zip_with(
        sums, cell["steps"], lambda a, b: F.struct(*[(a[c] + b[c]).alias(c) for c in COUNTS])))
    parts = cells.groupBy("part").agg(F.collect_list(F.struct("steps")).alias("cells")).select("part", total.alias("steps"))
    names = F.array(*[F.lit(o) for o in orders])
    rows = parts.select("part", F.posexplode("steps").alias("at", "counts")).select(
        "part", F.get(names, F.floor(F.col("at") / len(FILTERS)).cast("int")).alias("filter_order"),
        (F.col("at") % len(FILTERS) + 1).alias("step"), "counts.*")
    same_filter = Window.partitionBy("part", F.substring("filter_order", F.col("step"), F.lit(1)))
    return rows.withColumn("shapley", F.sum("removed").over(same_filter))


def filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """The five filters in every order, by language."""
    return audit_filters(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
