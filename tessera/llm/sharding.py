"""Weighted shards by rendezvous hashing, in Spark SQL functions alone.

Every shard draws a number for a record's key, and the record goes to the
highest draw. The key and the shards decide alone, on any cluster and in any
order of rows. A further shard takes records only into itself, and a removed
one only gives up its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Records that are numbered together in one task.
BLOCK_ROWS = 200_000


def _best(key: Sequence[Column], weights: Sequence[float], first: int = 0) -> Column:
    """The highest draw and its shard, over shards ``first``, ``first + 1``, ..."""

    def draw(shard: int, weight: float) -> Column:
        hashed = F.shiftrightunsigned(F.xxhash64(F.lit(shard), *key), 11)
        uniform = (hashed.cast("double") + 0.5) / float(1 << 53)
        return F.struct((weight / -F.log(uniform)).alias("draw"), F.lit(shard).alias("shard"))

    draws = [draw(first + i, float(w)) for i, w in enumerate(weights)]
    return F.greatest(*draws) if len(draws) > 1 else draws[0]


def shard_of(key: Sequence[Column], weights: Sequence[float]) -> Column:
    """The shard, from 0, of a record with this key. Shards receive records in
    proportion to their weights, which must be positive. All null keys are equal."""
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    return _best(key, weights)["shard"]


def assign_shards(
    records: DataFrame,
    key: Sequence[str],
    weights: Sequence[float],
    grown_by: float | None = None,
) -> DataFrame:
    """Every record with its ``shard`` and its ``slot`` there, gapless from 0.

    With ``grown_by``, ``grown_shard`` is where the record would lie if one more
    shard of that weight joined. Input columns of these three names are replaced.
    Slots follow a hash of the key and then the key; equal keys keep no set order.
    """
    if not weights or min(weights) <= 0 or (grown_by is not None and grown_by <= 0):
        raise ValueError("every shard needs a positive weight")
    names = [c for c in records.columns if c not in ("shard", "slot", "grown_shard") or c in key]
    cols = [F.col(f"`{c}`") for c in key]
    blocks = max(1, -(-records.count() // (BLOCK_ROWS * len(weights))))
    found = records.select(
        F.struct(*(F.col(f"`{c}`") for c in names)).alias("record"),
        F.pmod(F.xxhash64(F.lit(-1), *cols), F.lit(blocks)).alias("block"),
        _best(cols, weights).alias("best"),
        *([_best(cols, [grown_by], len(weights)).alias("added")] if grown_by else []),
    )
    placed = found.select(
        "record",
        "block",
        F.col("best.shard").alias("shard"),
        *(
            [F.greatest("best", "added")["shard"].alias("grown_shard")]
            if grown_by
            else [F.lit(None).cast("int").alias("grown_shard")]
        ),
    )
    # A shard's blocks are numbered one by one; the counts of those before give
    # each block its first slot.
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (
        placed.groupBy("shard", "block")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    )
    inside = Window.partitionBy("shard", "block").orderBy(*(F.col(f"record.`{c}`") for c in key))
    return (
        placed.withColumn("place", F.row_number().over(inside) - 1)
        .join(firsts, ["shard", "block"])
        .select(
            *(F.col(f"record.`{c}`").alias(c) for c in names if c not in ("shard", "slot", "grown_shard")),
            "shard",
            (F.col("first") + F.col("place")).cast("long").alias("slot"),
            "grown_shard",
        )
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """The ``documents`` table in equal shards by ``doc_id``, with each record's
    size in bytes (text and id) and checksum."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    data = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    records = docs.select(
        "doc_id",
        (F.octet_length(data) + 8).cast("long").alias("size"),
        F.crc32(data).alias("text_crc32"),
    )
    placed = assign_shards(records, ["doc_id"], [1.0] * shards, grown_by=1.0)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )
