"""Arrow functions over tables whose columns may have any names."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def map_batches(
    df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: StructType
) -> DataFrame:
    """``df.mapInArrow(run, schema)``, also where the name of a column holds a dot.

    Spark takes such a name for a field of a struct, so columns are numbered on the way.
    """
    names = df.columns
    numbered = df.select(*(F.col(f"`{c}`").alias(f"c{n}") for n, c in enumerate(names)))
    out = StructType().fromJson(schema.jsonValue())
    for n, field in enumerate(out.fields):
        field.name = out.names[n] = f"c{n}"

    def renamed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in run(batch.rename_columns(names) for batch in batches):
            yield batch.rename_columns([f"c{n}" for n in range(batch.num_columns)])

    return numbered.mapInArrow(renamed, out).toDF(*schema.names)
