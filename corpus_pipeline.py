"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept. Its result is stored in
the shared folder and read again, so a lost executor costs at most one stage's
work. All stages but the last return the columns of ``documents``, and take others with
any names. A null or wordless text goes in the first stage, repeated rows count as
copies of one document, and an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.decontamination import without_benchmark
from tessera.llm.line_dedup import drop_shared_lines
from tessera.llm.ngram_join import one_of_each_group
from tessera.llm.packing import pack
from tessera.llm.quality import good_documents
from tessera.llm.tokens import default_vocabulary
from tessera.operators.tables import new_run_dir

SEQUENCE_LENGTH = 2048
#: Documents are near copies when they share this percentage of their n-grams.
NEAR_NGRAM, NEAR_PERCENT = 5, 80
END_ID = 1
#: A document with this part of its lines from one other is a copy of it.
COPIED_LINES = 0.5
#: Other documents go if no more than this part of their text is left without shared lines.
LEAST_KEPT = 0.05


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier rejects go."""
    return good_documents(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lines that several documents share stay in one of them; ``n_chars`` follows.

    A copy of one other document keeps its lines, so that the next stage finds it whole. A
    document made of lines from several goes if next to nothing of its text is left.
    """
    found = drop_shared_lines(docs.withColumn("n_chars", F.char_length("text").cast("long")), whole_copies=COPIED_LINES)
    kept = found.where((F.col("n_dropped") == 0) | (F.char_length("text") > LEAST_KEPT * F.col("n_chars")))
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(*(f"`{c}`" for c in docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with nearly equal text, the one with the smallest id stays."""
    return one_of_each_group(docs, ngram=NEAR_NGRAM, percent=NEAR_PERCENT)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold a passage of ``benchmark`` go."""
    return without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as pieces of sequences of token ids."""
    return pack(docs, SEQUENCE_LENGTH, END_ID, default_vocabulary())


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``."""
    folder = new_run_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
