"""Lengths of the documents in flat token files.

Such a file is nothing but ids of fixed width, one document after the other, each
ended by a separator id; there is no index. Files are cut into blocks of bytes
that tasks scan alone, each noting where separators stand. A prefix scan over the
blocks of a file then tells every block how many documents ended before it and
where the document began that runs into it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.tables import new_run_dir

BLOCK_BYTES = 16 << 20

#: Tasks of one scan; more blocks than this share them.
MOST_TASKS = 20_000


def separators(data: bytes, dtype: str, separator: int) -> np.ndarray:
    """Numbers of the ids in ``data`` that are the separator."""
    return np.flatnonzero(np.frombuffer(data, dtype=dtype) == separator)


def _scan(dtype: str, separator: int, block_bytes: int):
    width = np.dtype(dtype).itemsize

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, first, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                store, name = pafs.FileSystem.from_uri(path)
                with store.open_input_file(name) as file:
                    data = file.read_at(min(block_bytes, length - first) // width * width, first)
                ends = separators(data, dtype, separator) + first // width
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([path]),
                        pa.array([first // width], pa.int64()),
                        pa.array([(first + len(data)) // width], pa.int64()),
                        pa.array([ends], pa.list_(pa.int64())),
                    ],
                    names=["path", "first", "end", "ends"],
                )

    return run


def document_lengths(
    spark: SparkSession,
    files: str,
    separator: int,
    dtype: str = "<u2",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``path, document, first, n_tokens, closed`` per document of the files in a folder.

    ``document`` counts from 0 within its file, ``first`` is its first id's place
    there, and ``n_tokens`` leaves the separator out. What follows a file's last
    separator is a document that isn't ``closed``. Two separators in a row
    enclose an empty document. Bytes at a file's end that make no whole id are
    ignored, and an empty file has no documents.
    """
    width = np.dtype(dtype).itemsize
    block_bytes = max(block_bytes // width, 1) * width
    blocks = (
        spark.read.format("binaryFile")
        .load(files)
        .where(F.col("length") >= width)
        .select("path", "length")
        .select(
            "path",
            F.explode(F.expr(f"sequence(0L, length - 1, {block_bytes}L)")).alias("first"),
            "length",
        )
    )
    tasks = min(max(blocks.count(), 1), MOST_TASKS)
    scratch = f"{new_run_dir(spark, 'token-counts')}/blocks"
    blocks.repartition(tasks).mapInArrow(
        _scan(dtype, separator, block_bytes), "path string, first long, end long, ends array<long>"
    ).write.parquet(scratch)
    scanned = spark.read.parquet(scratch)

    # One row per block; the separators themselves take no part in the scan.
    in_file = Window.partitionBy("path").orderBy("first")
    before = in_file.rowsBetween(Window.unboundedPreceding, -1)
    carried = scanned.select(
        "path", "first", F.size("ends").alias("n"), F.get("ends", F.size("ends") - 1).alias("last")
    ).select(
        "path",
        "first",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents"),
        F.coalesce(F.max("last").over(before), F.lit(-1)).alias("open"),
        F.lead("first").over(in_file).isNull().alias("final"),
    )
    joined = scanned.join(carried, ["path", "first"])
    # The end of the file closes a document only if something follows the last separator.
    stops = F.transform("ends", lambda e: F.struct(e.alias("at"), F.lit(True).alias("closed")))
    last_stop = F.coalesce(F.get("ends", F.size("ends") - 1), F.col("open"))
    stops = F.when(
        F.col("final") & (last_stop + 1 < F.col("end")),
        F.concat(stops, F.array(F.struct(F.col("end").alias("at"), F.lit(False).alias("closed")))),
    ).otherwise(stops)
    found = F.transform(
        stops,
        lambda s, i: F.struct(
            (F.col("documents") + i).alias("document"),
            (F.coalesce(F.get("ends", i - 1), F.col("open")) + 1).alias("first"),
            s["at"].alias("at"),
            s["closed"].alias("closed"),
        ),
    )
    return joined.select("path", F.explode(found).alias("d")).select(
        "path",
        "d.document",
        "d.first",
        (F.col("d.at") - F.col("d.first")).alias("n_tokens"),
        "d.closed",
    )
