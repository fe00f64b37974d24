"""Bottom-k fingerprints of texts, in Spark SQL functions alone.

A fingerprint is the ``k`` smallest distinct hashes of a text's word shingles,
sorted. Fingerprints of parts merge into the fingerprint of the whole, and two
of them estimate how much the texts resemble or contain each other; one alone
estimates the number of distinct shingles. With up to ``k`` distinct shingles
in the texts, the figures are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.ranking import value_positions
from tessera.operators.tables import new_run_dir

#: Hashes kept per text and words per shingle.
HASHES = 128
WORDS = 5

#: Hashes are 48 bits wide: 12 hexadecimal digits, always positive.
HASH_BITS = 48


def _bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def fingerprint(text: Column, k: int = HASHES, words: int = WORDS) -> Column:
    """The sorted ``k`` smallest shingle hashes of a text, as an array of long.

    Words are runs without white space, in lower case. A text of fewer than
    ``words`` words is one shingle; one without words has an empty fingerprint.
    """
    split = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), "[ \t-\r]+"), "")

    def smallest(hashes: Column) -> Column:
        # Sorting a long text's hashes is avoided: those below a bound that
        # about 4k of them should pass are enough whenever k distinct ones pass.
        bound = (F.lit(float(4 * k << HASH_BITS)) / F.size(hashes)).cast("long")
        few = F.array_distinct(F.filter(hashes, lambda h: h < bound))
        chosen = _bind(
            few, lambda f: F.when(F.size(f) >= k, f).otherwise(F.array_distinct(hashes))
        )
        return F.slice(F.sort_array(chosen), 1, k)

    def shingles(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(hashes) - words, F.lit(0)))
        runs = F.transform(
            starts,
            lambda i: F.shiftrightunsigned(
                F.xxhash64(*(F.get(hashes, i + j) for j in range(words))), 64 - HASH_BITS
            ),
        )
        return F.when(F.size(hashes) > 0, _bind(runs, smallest)).otherwise(
            F.array().cast("array<bigint>")
        )

    return _bind(F.transform(split, lambda w: F.xxhash64(w)), shingles)


def merged(a: Column, b: Column, k: int = HASHES) -> Column:
    """The fingerprint of both texts' shingles together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = HASHES) -> Column:
    """Estimated intersection over union of the shingle sets, 0 to 1.

    Two empty fingerprints are alike (1); an empty and another are not (0).
    """

    def share(whole: Column) -> Column:
        top = F.element_at(whole, -1)
        common = F.size(F.filter(F.array_intersect(a, b), lambda h: h <= top))
        return F.when(F.size(whole) == 0, 1.0).otherwise(common / F.size(whole))

    return F.when(a == b, 1.0).otherwise(_bind(merged(a, b, k), share))


def distinct_shingles(a: Column, k: int = HASHES) -> Column:
    """Estimated number of distinct shingles behind a fingerprint."""
    top = F.element_at(a, -1)
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise(
        (k - 1) * F.lit(float(1 << HASH_BITS)) / top
    )


def containment(a: Column, b: Column, k: int = HASHES) -> Column:
    """Estimated share of the first text's distinct shingles that the second holds."""
    both = resemblance(a, b, k) * distinct_shingles(merged(a, b, k), k)
    return F.when(F.size(a) == 0, 1.0).otherwise(
        F.least(F.lit(1.0), both / distinct_shingles(a, k))
    )


def as_text(a: Column) -> Column:
    """A fingerprint as one string of base64 digits, eight for each hash."""
    digits = F.transform(a, lambda h: F.lpad(F.hex(h), HASH_BITS // 4, "0"))
    return F.regexp_replace(F.base64(F.unhex(F.array_join(digits, ""))), "[\r\n]", "")


def _neighbours(docs: DataFrame) -> DataFrame:
    """``doc_id, previous_id, head_chars, repeated`` for every distinct id.

    The previous id is the next smaller one (for the smallest, the largest);
    ``head_chars`` is a quarter of that document's length. Ranks are computed
    within ranges of ids, so no task orders them all.
    """
    lengths = docs.where("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.char_length("text")).alias("n_chars")
    )
    places = value_positions(docs, "doc_id")
    places = places.join(lengths, "doc_id")
    ends = places.select(
        ((F.col("_below") + F.col("_n")) % F.col("_total")).alias("_below"),
        F.col("doc_id").alias("previous_id"),
        F.floor(F.coalesce("n_chars", F.lit(0)) / 4).cast("int").alias("head_chars"),
    )
    return places.join(ends, "_below").select(
        "doc_id", "previous_id", "head_chars", (F.col("_n") > 1).alias("repeated")
    )


def with_edited_copies(docs: DataFrame, k: int = HASHES) -> DataFrame:
    """Each document, an edited copy of it, and the fingerprints of both.

    ``docs`` needs ``doc_id`` and ``text`` (null: empty); other columns are
    ignored. The copy's last quarter is replaced by as many characters, or as
    many as there are, from the start of the next document in ascending order of
    id; after the last comes the first. Returns ``doc_id, text, edited_text,
    hashes, edited_hashes, next_hashes``. Of several rows with
    one id, the smallest text is what precedes them sees as next. A row without
    an id has no next document, so its copy just ends early.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    path = f"{new_run_dir(spark, 'fingerprints')}/neighbours"
    _neighbours(docs).write.parquet(path)
    neighbours = spark.read.parquet(path)

    # Both joins read the texts by id, so one shuffle serves them; rows without an
    # id take part in neither.
    placed = docs.where("doc_id is not null")
    heads = placed.join(neighbours, "doc_id").select(
        F.col("previous_id").alias("doc_id"),
        F.struct(
            F.substring("text", F.lit(1), F.col("head_chars")).alias("head"),
            fingerprint(F.col("text"), k).alias("fingerprint"),
        ).alias("next"),
    )
    if neighbours.where("repeated").limit(1).count():
        heads = heads.groupBy("doc_id").agg(F.min("next").alias("next"))
    n = F.char_length("text")
    quarter = F.floor(n / 4).cast("int")
    edited = F.concat(
        F.substring("text", F.lit(1), n - quarter),
        F.coalesce(F.substring("next.head", F.lit(1), quarter), F.lit("")),
    )
    alone = docs.where("doc_id is null").withColumn("next", F.lit(None).cast(heads.schema["next"].dataType))
    return placed.join(heads, "doc_id", "left").unionByName(alone).select(
        "doc_id",
        "text",
        edited.alias("edited_text"),
        fingerprint(F.col("text"), k).alias("hashes"),
        fingerprint(edited, k).alias("edited_hashes"),
        F.coalesce("next.fingerprint", F.array().cast("array<bigint>")).alias("next_hashes"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of the ``documents`` table and what they say about edits."""
    found = with_edited_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select(
        "doc_id",
        F.char_length("text").cast("long").alias("n_chars"),
        F.sha2(F.encode("edited_text", "UTF-8"), 256).alias("edited_sha256"),
        as_text(F.col("hashes")).alias("fingerprint"),
        as_text(F.col("edited_hashes")).alias("edited_fingerprint"),
        resemblance(F.col("hashes"), F.col("edited_hashes")).alias("near_edited"),
        resemblance(F.col("hashes"), F.col("next_hashes")).alias("near_next"),
        distinct_shingles(F.col("hashes")).alias("n_shingles"),
    )
