"""Removal of lines that several documents share, in Spark SQL functions.

Lines are compared without white space at their ends and with A-Z as a-z. A
line found in enough documents stays only in the document with the smallest id
that holds it. Lines are exploded with their positions as 128-bit hashes and counted
per hash over distinct documents. The positions of the ones to drop go back to their
documents, which are put together again from the others.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.tables import new_run_dir


def _line_key(line: Column) -> Column:
    """The line as compared. Only A-Z are folded, not other capital letters."""
    bare = F.btrim(line, F.lit(" \t\n\x0b\x0c\r"))
    return F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)).otherwise(
        F.translate(bare, string.ascii_uppercase, string.ascii_lowercase)
    )


def _hashed(key: Column) -> Column:
    return F.struct(
        F.xxhash64(F.lit(1), key).alias("a"), F.xxhash64(F.lit(2), key).alias("b")
    )


def drop_shared_lines(
    docs: DataFrame, min_chars: int = 10, min_documents: int = 2, whole_copies: float | None = None
) -> DataFrame:
    """``docs`` without the lines that at least ``min_documents`` documents hold.

    Lines whose compared form has fewer than ``min_chars`` characters stay. The
    ``text`` column holds the lines kept, joined by line feeds (a null text is one
    empty line); all other columns stay, and ``n_lines`` and ``n_dropped`` are
    added or replaced. Rows with equal ids count as one document. A row without an
    id counts for nothing and keeps all its lines.

    With ``whole_copies``, a document keeps all lines if at least this part of those that
    count would go because of one and the same document: it is a copy of that one, which is for
    a search for similar documents to judge, and all that this left of it would be the
    lines that were changed.
    """
    spark = docs.sparkSession
    scratch = new_run_dir(spark, "line-dedup")
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    (
        docs.where("doc_id is not null")
        .select("doc_id", F.posexplode(lines).alias("at", "line"))
        .select("doc_id", "at", _line_key(F.col("line")).alias("key"))
        .where(F.char_length("key") >= min_chars)
        .select("doc_id", "at", _hashed(F.col("key")).alias("key"))
        .write.parquet(f"{scratch}/lines")
    )
    held = spark.read.parquet(f"{scratch}/lines")
    first, last = F.min("doc_id"), F.max("doc_id")
    often = first < last if min_documents == 2 else F.count_distinct("doc_id") >= min_documents
    shared = held.groupBy("key").agg(first.alias("keeper"), often.alias("often")).where("often").drop("often")
    # Stored, so that Spark can split the partition of a line that very many documents hold:
    # it doesn't when one side of a join has just been aggregated.
    shared.write.parquet(f"{scratch}/shared")
    drops = (
        held.join(spark.read.parquet(f"{scratch}/shared"), "key")
        .where(F.col("doc_id") > F.col("keeper"))
        .groupBy("doc_id", "keeper")
        .agg(F.collect_list("at").alias("drops"))
        .groupBy("doc_id")
        .agg(F.flatten(F.collect_list("drops")).alias("drops"), F.max(F.size("drops")).alias("from_one"))
    )
    others = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    record = F.struct(F.lit(0).alias("_"), *(F.col(f"`{c}`") for c in others)).alias("record")
    joined = docs.select("doc_id", lines.alias("lines"), record).join(drops, "doc_id", "left")
    places = F.sequence(F.lit(0), F.size("lines") - 1)
    kept = F.transform(F.array_except(places, "drops"), lambda at: F.get("lines", at))
    whole = F.col("drops").isNull()
    if whole_copies is not None:
        counted = F.size(F.filter("lines", lambda line: F.char_length(_line_key(line)) >= min_chars))
        whole |= F.col("from_one") >= whole_copies * counted
    joined = joined.select("record", "lines", F.when(whole, F.col("lines")).otherwise(kept).alias("kept"))
    return joined.select(
        *(
            F.array_join("kept", "\n").alias("text") if c == "text" else F.col(f"record.`{c}`").alias(c)
            for c in docs.columns
            if c not in ("n_lines", "n_dropped")
        ),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"),
    )


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of the ``documents`` table once shared lines are dropped."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return drop_shared_lines(docs).select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"),
    )
