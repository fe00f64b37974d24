"""What each of several filters costs and adds, in every order of applying them.

Only the set of filters that a document fails matters, so documents are counted per
set first. An order removes a document at the first filter of its set. All orders that
begin alike are neighbours in the dictionary: their numbers (Lehmer codes) form an
interval. Each set's count is therefore added where such an interval begins and taken
off where it ends, and a running sum over the orders gives what every step removes.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Short, repetitive, shouting, holding signs of markup or code, and copied texts.
FILTERS = "ABCDE"
SPACES = r"[\x20\x09-\x0D]+"


def order_number(order: Sequence[int], size: int) -> int:
    """The number of the first order of ``size`` filters that begins with ``order``,
    in dictionary order."""
    return sum(
        (x - sum(y < x for y in order[:i])) * factorial(size - 1 - i) for i, x in enumerate(order)
    )


def removal_intervals(size: int) -> list[tuple[int, int, int, int]]:
    """``failed, step, first, end``: the orders ``first`` to ``end - 1`` remove a document
    that fails the filters in ``failed`` (one bit each) at ``step``."""
    found = []
    for step in range(1, size + 1):
        for begin in permutations(range(size), step):
            earlier, here = sum(1 << x for x in begin[:-1]), 1 << begin[-1]
            first = order_number(begin, size)
            found += [
                (failed, step, first, first + factorial(size - step))
                for failed in range(1 << size)
                if failed & here and not failed & earlier
            ]
    return found


def audit_orders(counts: DataFrame, filters: str, losses: Sequence[str] = ()) -> DataFrame:
    """What each step of every order of ``filters`` keeps and removes, per part.

    ``counts`` holds rows of ``part``, ``failed`` (the n-th filter is the bit 2^n) and
    ``documents``, and for each of ``losses`` how many of these are such documents.
    Rows with equal ``part`` and ``failed`` add up; a null part is the empty text.
    Returns one row per part, order and step with ``filter_order``, ``step``, ``kept``,
    ``removed``, ``redundant`` (fail this filter, removed earlier), ``unique_fails`` (fail
    no other), ``<loss>_lost`` (removed here), and ``shapley``: what the filter removes,
    summed over all orders. No rows give no rows.
    """
    spark, size = counts.sparkSession, len(filters)
    sums = [F.sum(c).cast("long").alias(c) for c in ("documents", *losses)]
    counts = counts.groupBy(F.coalesce("part", F.lit("")).alias("part"), "failed").agg(*sums).checkpoint()

    intervals = spark.createDataFrame(removal_intervals(size), "failed int, step int, first int, end int")
    ends = F.explode(F.array(F.struct(F.col("first").alias("order"), F.lit(1).alias("sign")),
                             F.struct(F.col("end").alias("order"), F.lit(-1).alias("sign"))))
    changes = (
        counts.join(F.broadcast(intervals), "failed")
        .select("part", "step", "documents", *losses, ends.alias("at"))
        .groupBy("part", "step", "at.order")
        .agg(*(F.sum(F.col(c) * F.col("at.sign")).alias(c) for c in ("documents", *losses)))
    )
    steps = [
        (n, "".join(filters[x] for x in order), step, order[step - 1])
        for n, order in enumerate(permutations(range(size)))
        for step in range(1, size + 1)
    ]
    orders = spark.createDataFrame(steps, "order int, filter_order string, step int, filter int")
    totals = counts.groupBy("part").agg(F.sum("documents").alias("total"))
    grid = totals.select("part", "total", F.explode(F.sequence(F.lit(0), F.lit(factorial(size) - 1))).alias("order"))

    fails = (
        counts.select("part", "failed", "documents", F.explode(F.sequence(F.lit(0), F.lit(size - 1))).alias("filter"))
        .where(F.expr("failed & shiftleft(1, filter)") != 0)
        .groupBy("part", "filter")
        .agg(
            F.sum("documents").alias("fails"),
            F.sum(F.when(F.expr("failed = shiftleft(1, filter)"), F.col("documents"))).alias("unique_fails"),
        )
    )
    table = (
        grid.join(F.broadcast(orders), "order")
        .join(changes, ["part", "step", "order"], "left")
        .join(fails, ["part", "filter"], "left")
        .repartition("part")
    )
    through = Window.partitionBy("part", "step").orderBy("order")
    removed = {c: F.coalesce(F.sum(c).over(through), F.lit(0)) for c in ("documents", *losses)}
    table = table.select(
        "part", "filter_order", "step", "filter", "total", "fails", "unique_fails",
        *(c.alias(f"removed_{name}") for name, c in removed.items()),
    )
    so_far = F.sum("removed_documents").over(Window.partitionBy("part", "filter_order").orderBy("step"))
    here = F.col("removed_documents")
    by_filter = F.sum(here).over(Window.partitionBy("part", "filter"))
    out = table.withColumns({"kept": F.col("total") - so_far, "shapley": by_filter})
    return out.select(
        "part",
        "filter_order",
        "step",
        "kept",
        here.alias("removed"),
        (F.coalesce("fails", F.lit(0)) - here).alias("redundant"),
        F.coalesce("unique_fails", F.lit(0)).alias("unique_fails"),
        *(F.col(f"removed_{c}").alias(f"{c}_lost") for c in losses),
        "shapley",
    )


def _text_fails(text: Column) -> Column:
    """The text filters that ``text`` fails, as bits."""
    words = F.array_remove(F.split(text, SPACES), "")
    capitals = F.char_length(F.regexp_replace(text, "[^A-Z]+", ""))
    conditions = [
        F.size(words) < 50,
        100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        100 * capitals > 5 * F.char_length(text),
        text.rlike("[#$%&*|]"),
    ]
    return sum((F.when(c, 1 << n).otherwise(0) for n, c in enumerate(conditions)), F.lit(0))


def failed_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted per ``part`` (their source) and set of ``FILTERS`` that they fail.

    ``docs`` needs ``doc_id, source, text``, and ``labels`` has ``doc_id, quality, toxic``; other
    columns are ignored. ``good`` and ``toxic`` count the documents labelled so. A null
    text is empty. A text is a copy when a smaller id has the same one; rows with
    equal ids aren't copies of each other, and a row without an id comes first.
    """
    text = F.coalesce("text", F.lit(""))
    marked = docs.select(
        "doc_id",
        F.coalesce("source", F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("same"),
        _text_fails(text).alias("failed"),
    )
    known = labels.groupBy("doc_id").agg(
        F.max(F.expr("quality = 1")).alias("good"), F.max(F.expr("toxic = 1")).alias("toxic")
    )
    marked = marked.join(known, "doc_id", "left").select(
        "doc_id", "part", "same", "failed", *(F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic"))
    )
    # A text that very many documents share shrinks to a row per part and label before
    # its rows meet.
    group = ["same", "part", "failed", "good", "toxic"]
    met = (
        marked.groupBy("doc_id", *group)
        .agg(F.count(F.lit(1)).alias("rows"))
        .groupBy(*group)
        .agg(F.min(F.struct("doc_id", "rows")).alias("first"), F.sum("rows").alias("rows"))
        .withColumn("least", F.min(F.struct("first.doc_id")).over(Window.partitionBy("same")))
    )
    originals = F.when(F.col("first.doc_id").eqNullSafe(F.col("least.doc_id")), F.col("first.rows")).otherwise(0)
    copied = 1 << FILTERS.index("E")
    kinds = F.array(
        F.struct(F.col("failed").alias("failed"), originals.alias("documents")),
        F.struct((F.col("failed") + copied).alias("failed"), (F.col("rows") - originals).alias("documents")),
    )
    split = met.select("part", "good", "toxic", F.explode(kinds).alias("kind")).where("kind.documents > 0")
    return split.groupBy("part", "kind.failed").agg(
        F.sum("kind.documents").alias("documents"),
        *(F.sum(F.when(F.col(c), F.col("kind.documents")).otherwise(0)).alias(c) for c in ("good", "toxic")),
    )


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """All orders of the five filters over the ``documents`` table, per source."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return audit_orders(failed_filters(docs, labels), FILTERS, ["good", "toxic"])
