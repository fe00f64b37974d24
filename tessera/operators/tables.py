"""Tables that change by whole versions, published views and saved reports.

Parquet files cannot be updated in place, so every change (add or drop a
column, delete rows, reload, upsert) is a DataFrame transform written to a new
version folder. A version counts only once Spark's job commit has written its
``_SUCCESS`` marker, so a reader, or a job resumed after a crash, never sees a
half-written table. After the data, a ``_COMMITTED`` marker is written with an
optional note (for example which extract the version applied); a version
without it is ignored. The catalog name is then pointed at the new folder in
one metadata step. Folders live under the shared checkpoint folder that the
session names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from functools import lru_cache

from py4j.java_gateway import JVMView
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SUCCESS = "_SUCCESS"
COMMITTED = "_COMMITTED"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder every executor can reach"
        )
    return d.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/tessera/{job}/{uuid.uuid4().hex}"


@lru_cache(maxsize=1)
def _path_class(jvm: JVMView):
    """Looked up once: each part of a Java name costs a call to the JVM."""
    return jvm.org.apache.hadoop.fs.Path


def _hadoop_fs(spark: SparkSession, path: str):
    p = _path_class(spark.sparkContext._jvm)(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_fs(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _hadoop_fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file; used as a commit record."""
    fs, p = _hadoop_fs(spark, path)
    out = fs.create(p, True)
    if text:
        out.write(text.encode("utf-8"))
    out.close()


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder this process created earlier in the same run."""
    fs, p = _hadoop_fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def first_line(spark: SparkSession, path: str) -> str:
    """The first line of a text file, without reading the rest."""
    fs, p = _hadoop_fs(spark, path)
    java = spark.sparkContext._jvm.java.io
    reader = java.BufferedReader(java.InputStreamReader(fs.open(p), "UTF-8"))
    line = reader.readLine()
    reader.close()
    return line or ""


def read_marker(spark: SparkSession, path: str) -> str | None:
    fs, p = _hadoop_fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    jvm = spark.sparkContext._jvm
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


class VersionedTable:
    """A named Parquet table stored as numbered, committed version folders."""

    def __init__(self, spark: SparkSession, name: str, root: str):
        self.spark = spark
        self.name = name
        self.root = root.rstrip("/")

    def _version_path(self, n: int) -> str:
        return f"{self.root}/v{n:08d}"

    def versions(self) -> list[int]:
        """Committed version numbers, oldest first."""
        fs, markers = _hadoop_fs(self.spark, f"{self.root}/v*/{COMMITTED}")
        return sorted(int(m.getPath().getParent().getName()[1:]) for m in fs.globStatus(markers) or [])

    def current_version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def current_path(self) -> str | None:
        n = self.current_version()
        return None if n is None else self._version_path(n)

    def read(self) -> DataFrame | None:
        path = self.current_path()
        return None if path is None else self.spark.read.parquet(path)

    def read_since(self, version: int = -1) -> DataFrame | None:
        """The rows of all versions after ``version``, for a table kept as change sets."""
        paths = [self._version_path(n) for n in self.versions() if n > version]
        return self.spark.read.parquet(*paths) if paths else None

    def notes(self) -> list[str]:
        """The commit notes of all committed versions, oldest first."""
        return [self.note(n) for n in self.versions()]

    def note(self, version: int) -> str:
        return read_marker(self.spark, f"{self._version_path(version)}/{COMMITTED}") or ""

    def _next_version(self) -> int:
        children = list_children(self.spark, self.root)
        return max((int(c[1:]) + 1 for c in children if c.startswith("v") and c[1:].isdigit()), default=0)

    def add_each(self, df: DataFrame, column: str) -> None:
        """Commit the rows of each ``column`` value (a time without a zone) as a version of
        their own, oldest first, with the time as its note.

        One job writes them all to a folder beside the versions; each then moves into
        place, so a stop in between leaves the later ones out. Earlier versions stay
        valid: read the table with :meth:`read_since`.
        """
        epoch = dt.datetime(1970, 1, 1)
        moment = F.timestamp_diff("MICROSECOND", F.lit(epoch).cast("timestamp_ntz"), F.col(column))
        folder = f"{self.root}/writing-{uuid.uuid4().hex}"
        df.withColumn("version_of", moment).write.partitionBy("version_of").parquet(folder)
        written = sorted(
            int(child.removeprefix("version_of="))
            for child in list_children(self.spark, folder)
            if child.startswith("version_of=")
        )
        for n, value in enumerate(written, self._next_version()):
            fs, source = _hadoop_fs(self.spark, f"{folder}/version_of={value}")
            if not fs.rename(source, _hadoop_fs(self.spark, self._version_path(n))[1]):
                raise OSError(f"could not move {source} into place")
            note = (epoch + dt.timedelta(microseconds=value)).isoformat()
            write_marker(self.spark, f"{self._version_path(n)}/{COMMITTED}", note)
        remove_own_dir(self.spark, folder)

    def replace(
        self,
        df: DataFrame,
        note: str = "",
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Write ``df`` as the next version and point the catalog name at it.

        ``check`` runs on the written files before the commit marker, so a
        check costs a scan of the new version rather than a second
        computation of ``df``; if it raises, the version is never committed
        and the previous one stays current. A folder left without a commit
        marker (failed check or crashed write) is skipped, never reused.
        """
        path = self._version_path(self._next_version())
        df.write.mode("errorifexists").parquet(path)
        if check is not None:
            check(self.spark.read.parquet(path))
        write_marker(self.spark, f"{path}/{COMMITTED}", note)
        point_name_at(self.spark, self.name, path)
        return self.spark.read.parquet(path)


def point_name_at(spark: SparkSession, name: str, path: str) -> None:
    """Let the catalog name ``name`` stand for the Parquet files in ``path``."""
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE `{name}` SET LOCATION '{path}'")
        spark.sql(f"REFRESH TABLE `{name}`")
    else:
        spark.sql(f"CREATE TABLE `{name}` USING parquet LOCATION '{path}'")


def create_table(spark: SparkSession, name: str, path: str, schema: StructType) -> None:
    """Create an empty typed table in ``path``, unless it is there, and name it."""
    if not path_exists(spark, path):
        spark.createDataFrame([], schema).write.parquet(path)
    point_name_at(spark, name, path)


def snapshot(spark: SparkSession, df: DataFrame, name: str, root: str) -> DataFrame:
    """Replace the snapshot table ``name`` with the rows of ``df``, written once.

    Later reads come from the written files, so they do not change when the
    inputs of ``df`` change. The snapshot is also registered as a temporary
    view of the session under ``name``.
    """
    if spark.catalog.tableExists(name):
        spark.catalog.dropTempView(name)
    table = VersionedTable(spark, f"{name}_store", root)
    stored = table.replace(df)
    stored.createOrReplaceTempView(name)
    return spark.table(name)


def publish_view(spark: SparkSession, query: str, name: str) -> DataFrame:
    """Publish a query as ``global_temp.<name>``, visible to every session of the
    application.

    Spark keeps the text and resolves it at each read. With tables named by path
    (``parquet.`...` ``) a read sees files added since the view was made, which a view
    made of a DataFrame would miss: that keeps the list of files it began with.
    """
    spark.sql(f"CREATE OR REPLACE GLOBAL TEMPORARY VIEW `{name}` AS {query}")
    return spark.table(f"global_temp.`{name}`")
