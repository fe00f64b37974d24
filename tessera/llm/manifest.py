"""A Merkle manifest: one digest that vouches for every row of a table.

Each row is a leaf. The leaves of a source stand in order, and runs of three nodes
become their parent until one is left; the sources' own nodes then form a last tree.
A node is known by the ranks of the leaves below it, from ``low`` to before ``high``.
A node's ancestors are the nodes whose intervals contain its own, and its siblings
cover what is left of its parent's interval.

Nodes are stored in blocks of up to 729 neighbours, the last six levels below one
node. So a tree of a billion leaves takes four rounds, no task gathers a large source,
and each block finds the path above it in one join on the level and the interval.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.tables import new_run_dir

ARITY = 3
#: Levels that are built, and stored, together.
LEVELS = 6
WIDTH = ARITY**LEVELS

PATH = "array<struct<before:string,after:string>>"


def digest(*parts: Column) -> Column:
    """The lower-case hex SHA-256 of the joined parts."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(columns: Sequence[Column]) -> Column:
    """The leaf of a row: every value with its length in bytes, ``-`` for a null."""
    texts = [c.cast("string") for c in columns]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def _parents(nodes: Column) -> Column:
    starts = F.sequence(F.lit(1), F.size(nodes), F.lit(ARITY))
    return F.transform(starts, lambda at: F.sha2(F.array_join(F.slice(nodes, at, ARITY), ""), 256))


def _siblings(nodes: Column, at: Column) -> Column:
    """What the parent's interval holds before and after the node at place ``at``."""
    first = at - at % ARITY
    return F.struct(
        F.array_join(F.slice(nodes, first + 1, at - first), "").alias("before"),
        F.array_join(F.slice(nodes, at + 2, first + ARITY - 1 - at), "").alias("after"),
    )


def root_of(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its siblings on each level."""
    return F.aggregate(path, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def siblings_digest(path: Column) -> Column:
    """The digest of all siblings on the way to the root, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def _ranked(leaves: DataFrame, folder: str) -> DataFrame:
    """``leaves`` with ``low``, their rank within their ``tree``, and the tree's ``size``.

    The rows are sorted across all tasks, and each task's share of a tree is counted.
    """
    order = ["tree", "order", "node"]
    at = [F.spark_partition_id().alias("task"), F.monotonically_increasing_id().alias("row")]
    leaves.repartitionByRange(*order).sortWithinPartitions(*order).select("*", *at).write.parquet(folder)
    rows = leaves.sparkSession.read.parquet(folder)
    tasks = Window.partitionBy("tree")
    before = F.sum("n").over(tasks.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    shares = (
        rows.groupBy("tree", "task")
        .agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
        .select("tree", "task", "first", F.coalesce(before, F.lit(0)).alias("before"), F.sum("n").over(tasks).alias("size"))
    )
    low = (F.col("row") - F.col("first") + F.col("before")).alias("low")
    return rows.join(shares, ["tree", "task"]).select("tree", "size", low, "node", "record")


def _build(leaves: DataFrame, folder: str) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of the trees over ``leaves``, lowest levels first, and ``tree, node`` of
    the roots. Each round takes the top nodes of the last one's blocks."""
    spark = leaves.sparkSession
    nodes = _ranked(leaves, f"{folder}/ranked")
    rounds: list[DataFrame] = []
    while True:
        span = WIDTH ** len(rounds)  # leaves below a node of level 0 in this round
        bucket = F.floor(F.col("low") / (span * WIDTH)).alias("bucket")
        block = nodes.groupBy("tree", "size", bucket).agg(
            F.array_sort(F.collect_list(F.struct("low", "node", "record"))).alias("members")
        )
        block = block.withColumn("level0", F.col("members")["node"])
        for level in range(LEVELS):
            # Without more than one node in the whole tree, this level is its root.
            more = F.col("size") > span * ARITY**level
            block = block.withColumn(f"level{level + 1}", F.when(more, _parents(F.col(f"level{level}"))))
        low = F.col("bucket") * (span * WIDTH)
        block = block.withColumns(
            {
                "low": low,
                "high": F.least(low + span * WIDTH, "size"),
                "node": F.coalesce(*(F.col(f"level{n}")[0] for n in range(LEVELS, -1, -1))),
            }
        )
        path = f"{folder}/levels-from-{len(rounds) * LEVELS}"
        block.write.parquet(path)
        rounds.append(spark.read.parquet(path))
        nodes = rounds[-1].select("tree", "size", "low", "node", F.lit(0).alias("record"))
        if rounds[-1].where(F.col("size") > span * WIDTH).isEmpty():
            return rounds, nodes.select("tree", "node")


def _with_paths(rounds: Sequence[DataFrame], roots: DataFrame) -> DataFrame:
    """``tree, node, record, path, root`` of all leaves below ``roots``, which has ``tree``, ``root``
    and the ``path`` from there on."""
    above = roots.select("tree", F.lit(0).alias("low"), F.lit(None).cast("long").alias("high"), "path", "root")
    for number in range(len(rounds) - 1, -1, -1):
        span = WIDTH**number
        a, b = above.alias("a"), rounds[number].alias("b")
        inside = (F.col("a.low") <= F.col("b.low")) & (F.col("b.high") <= F.coalesce("a.high", "b.high"))
        same = (F.col("a.tree") == F.col("b.tree")) & (F.floor(F.col("a.low") / (span * WIDTH)) == F.col("b.bucket"))
        levels = F.array(
            *(
                F.when(
                    F.col(f"level{n + 1}").isNotNull(),
                    F.struct(F.col(f"level{n}").alias("nodes"), F.lit(ARITY**n).alias("span")),
                )
                for n in range(LEVELS)
            )
        )
        joined = b.join(a, same & inside).select(
            "b.tree", "b.size", "b.members", "a.path", "a.root", F.filter(levels, lambda x: x.isNotNull()).alias("levels")
        )

        def path(at: Column) -> Column:
            own = F.transform("levels", lambda x: _siblings(x["nodes"], F.floor(at / x["span"]).cast("int")))
            return F.concat(own, F.col("path"))

        found = F.transform("members", lambda m, at: F.struct(m.alias("m"), path(at).alias("path")))
        low = F.col("found.m.low")
        above = joined.select("tree", "size", "root", F.explode(found).alias("found")).select(
            "tree", low.alias("low"), F.least(low + span, "size").alias("high"), "found.m.node", "found.m.record",
            "found.path", "root",
        )
    return above.select("tree", "node", "record", "path", "root")


def build_manifest(leaves: DataFrame) -> DataFrame:
    """Every leaf with its source's root, the root of all, and its siblings on the way.

    ``leaves`` has ``source`` (null first, then by its bytes), ``order`` (the place within
    the source, then by leaf), ``leaf`` (a digest) and ``record``, whatever should stay
    with the leaf. Adds ``subroot``, ``root`` and ``path``: ``before`` and ``after`` hold the
    joined siblings on each level, lowest first. Repeated leaves count each, and no
    leaves have no root. See :func:`root_of` for checking a row against a root.
    """
    spark = leaves.sparkSession
    folder = new_run_dir(spark, "manifest")
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit("-"))
    # Stored, as sorting reads its input twice.
    leaves.select(tree.alias("tree"), "order", F.col("leaf").alias("node"), "record").write.parquet(f"{folder}/leaves")
    rounds, subroots = _build(spark.read.parquet(f"{folder}/leaves"), f"{folder}/sources")
    sources = subroots.select(F.lit("all").alias("tree"), F.col("tree").alias("order"), "node", F.col("tree").alias("record"))
    top, root = _build(sources, f"{folder}/all")
    whole = root.select("tree", F.array().cast(PATH).alias("path"), F.struct(F.col("node").alias("root")).alias("root"))
    above = _with_paths(top, whole).select(
        F.col("record").alias("tree"), "path", F.struct(F.col("node").alias("subroot"), "root.root").alias("root")
    )
    return _with_paths(rounds, above).select(
        F.when(F.col("tree") != "-", F.substr("tree", F.lit(2))).alias("source"),
        F.col("node").alias("leaf"),
        "record",
        "root.subroot",
        "root.root",
        "path",
    )


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of the ``documents`` table, and what it says of rows that lost their
    line feeds: those whose id has an even CRC-32 are checked in that state."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    names = ["doc_id", "source", "lang", "n_chars", "text"]
    even = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    joined = F.when(even, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    leaves = docs.select(
        "source",
        F.col("doc_id").alias("order"),
        row_digest([F.col(c) for c in names]).alias("leaf"),
        F.struct("doc_id", row_digest([*map(F.col, names[:-1]), joined]).alias("seen")).alias("record"),
    )
    checked = build_manifest(leaves).select(
        "record.doc_id",
        "leaf",
        "subroot",
        "root",
        siblings_digest(F.col("path")).alias("proof_sha256"),
        root_of(F.col("record.seen"), F.col("path")).alias("folded_root"),
    )
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
