"""Connected groups of records that share a key (same name, same phone, ...).

Records and keys form a bipartite graph; its connected components are found
by minimum-label propagation expressed as joins and hash aggregates. Each
round, every key takes the smallest label of its records, every record the
smallest label of its keys, every label takes the smallest label offered to
any record that holds it (hooking, so whole groups merge at once), and then
every record takes the label of its label, twice (pointer jumping). Long
chains of shared keys therefore settle in a few rounds rather than one round
per link. A key shared by very many records is reduced
by partial aggregation inside each task. Its result goes back to the records by a join
whose hot partitions Spark can split, and no pairs of records are ever emitted.

Each round's labels are written as Parquet to a scratch folder under the
session's shared checkpoint folder and read back. That cuts the lineage (a
lost executor recomputes at most one round) and, unlike ``checkpoint()``,
hands the optimizer a plain file scan: a checkpointed plan keeps the
statistics and inferred constraints of the plan it replaced, and across
rounds those grow until planning alone takes longer than the work.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.tables import new_run_dir, remove_own_dir

log = logging.getLogger(__name__)


def _splittable(sums: DataFrame, key: str) -> DataFrame:
    """``sums``, one row per ``key``, dealt out by something else than ``key``.

    A join on the key then shuffles both sides itself. It would otherwise keep the
    aggregate's partitions, and Spark can't split the other side's hot ones.
    """
    return sums.repartition(F.xxhash64(key))


def key_offers(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """The smallest label that the keys of each node offer it."""
    key_labels = edges.join(labels, "node").groupBy("key").agg(F.min("label").alias("key_label"))
    offers = edges.join(_splittable(key_labels, "key"), "key")
    return offers.groupBy("node").agg(F.min("key_label").alias("offered"))


def connected_by_keys(
    nodes: DataFrame,
    links: DataFrame,
    node_col: str,
    key_col: str,
    max_rounds: int = 200,
) -> DataFrame:
    """Label each node with the smallest node id of its connected group.

    ``nodes`` holds one column ``node_col``; ``links`` holds (``node_col``,
    ``key_col``) pairs, NULL keys ignored. Returns ``node_col, cluster_id``
    with one row per distinct node.
    """
    spark = nodes.sparkSession
    scratch = new_run_dir(spark, "clusters")

    def materialise(df: DataFrame, name: str) -> DataFrame:
        path = f"{scratch}/{name}"
        df.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    edges = materialise(
        links.where(F.col(key_col).isNotNull())
        .select(F.col(node_col).alias("node"), F.col(key_col).alias("key"))
        .distinct(),
        "edges",
    )
    labels = materialise(
        nodes.select(F.col(node_col).alias("node"))
        .where(F.col("node").isNotNull())
        .distinct()
        .withColumn("label", F.col("node")),
        "round-0",
    )
    for rounds in range(1, max_rounds + 1):
        offers = labels.join(key_offers(edges, labels), "node", "left")
        # Hooking: every node labelled L hands its best offer to L itself, so
        # the whole group moves to the smallest label any member sees, not
        # just the members next to it. Partial aggregation folds a big group
        # inside each task before the shuffle.
        hooks = (
            offers.where(F.col("offered") < F.col("label"))
            .groupBy("label")
            .agg(F.min("offered").alias("hook"))
        )
        own_hooks = hooks.select(F.col("label").alias("node"), F.col("hook").alias("own_hook"))
        proposed = (
            offers.join(_splittable(hooks, "label"), "label", "left")
            .join(own_hooks, "node", "left")
            .select(
                "node",
                F.col("label").alias("old"),
                F.least(
                    "label",
                    F.coalesce("offered", "label"),
                    F.coalesce("hook", "label"),
                    F.coalesce("own_hook", "label"),
                ).alias("label"),
            )
        )
        # Pointer jumping: a node also takes its label's label, twice, so a
        # label travels four times as far along a chain each round.
        for _ in range(2):
            parents = proposed.select(
                F.col("node").alias("label"), F.col("label").alias("grand")
            )
            proposed = proposed.join(parents, "label", "left").select(
                "node", "old", F.least("label", F.coalesce("grand", "label")).alias("label")
            )
        updated = materialise(
            proposed.select("node", "label", (F.col("label") < F.col("old")).alias("moved")),
            f"round-{rounds}",
        )
        remove_own_dir(spark, f"{scratch}/round-{rounds - 1}")
        moved = updated.where("moved").limit(1).count()
        labels = updated.select("node", "label")
        log.info("clusters: round %d, labels still moving: %s", rounds, bool(moved))
        if moved == 0:
            break
    else:
        raise RuntimeError(f"clusters did not settle within {max_rounds} rounds")
    remove_own_dir(spark, f"{scratch}/edges")
    return labels.select(F.col("node").alias(node_col), F.col("label").alias("cluster_id"))
