"""Groups of documents whose word n-gram sets are nearly equal.

Two documents link when 100 * intersection >= percent * union over their sets
of distinct word n-grams; a component is everything a chain of links reaches.
The join is exact: no pair of linked documents is missed, at any group size.

1. Every text becomes a digest of its set. Documents with equal sets form one
   class, so copies are compared once, however many there are.
2. The classes that may link are brought together by shared parts. Linked sets
   of bounded size differ in at most k elements; cut by hash range into more
   than k parts, they must agree in at least one whole part. A part's digest is
   the shuffle key, and since parts hold several n-grams, a passage that many
   documents share does not bring them together.
3. All classes that share a part with the same smallest class meet in one task,
   which compares short signatures of their sets. A signature shows how much two
   sets differ at least, so most classes that only share some text part here.
4. Those that remain close meet with their whole sets and are joined in a prefix
   tree (``prefix_tree``). In this step and the one before, a large meeting is cut
   into blocks and every pair of blocks becomes a meeting of its own.
5. The groups found there are merged into components.

Documents without words have an empty set and link with nothing. A null text
is empty; a null id is kept but joins no component. Several rows with one id
are compared by the text each of them holds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.prefix_tree import linked_groups
from tessera.llm.words import mix, shingle_hashes, text_slices, word_hashes
from tessera.operators.clusters import connected_by_keys
from tessera.operators.tables import new_run_dir

#: n-grams that meet in one prefix tree; more are cut into blocks.
BLOCK_NGRAMS = 400_000
#: The same for signatures, where each set counts as SET_COST n-grams more.
BLOCK_SIGNED, SET_COST = 20_000_000, 1_000
#: Bits of the longest signature.
LONGEST_SIGNATURE = 1 << 20

_U = np.uint64
_SEEDS = [_U(0xA24BAED4963EE407), _U(0x9FB21C651E98DF25), _U(0xC2B2AE3D27D4EB4F)]


def _sets(texts: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(distinct n-gram hashes, first of each text and the end) per slice of texts."""
    for first, end, data, offsets in text_slices(texts):
        grams, firsts = shingle_hashes(*word_hashes(data, offsets), size)
        owner = np.repeat(np.arange(end - first), np.diff(firsts))
        order = np.lexsort((grams, owner))
        grams, owner = grams[order], owner[order]
        fresh = np.ones(len(grams), dtype=bool)
        fresh[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
        grams, owner = grams[fresh], owner[fresh]
        yield grams, np.searchsorted(owner, np.arange(end - first + 1))


def _sums(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Wrapping sum of each run of values; 0 for an empty run."""
    totals = np.concatenate([np.zeros(1, _U), np.cumsum(values, dtype=_U)])
    return totals[firsts[1:]] - totals[firsts[:-1]]


def _digests(grams: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    sizes = np.diff(firsts).astype(_U)
    return mix(_sums(mix(grams ^ _SEEDS[0]), firsts) + sizes)


def signatures(grams: np.ndarray, firsts: np.ndarray) -> list[bytes]:
    """A string of bits per set; a bit is 1 if an odd number of elements fall on it.

    Two sets differ in at least as many elements as their signatures do in bits. There are
    two to four bits for each element, a power of two in all, so a longer signature folds
    into a shorter one.
    """
    sizes = np.diff(firsts)
    widths = 64 << np.searchsorted(1 << np.arange(40), sizes / 32)
    widths = np.minimum(widths, LONGEST_SIGNATURE)
    starts = np.concatenate([[0], np.cumsum(widths)])
    place = grams & np.repeat(widths - 1, sizes).astype(_U)
    hits = np.bincount(np.repeat(starts[:-1], sizes) + place.astype(np.int64), minlength=starts[-1])
    data, cuts = np.packbits((hits & 1).astype(bool)), starts // 8
    return [data[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def _describe(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, signed = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], []
            for grams, firsts in _sets(batch.column("text"), size):
                counts.append(np.diff(firsts))
                digests.append(_digests(grams, firsts).view(np.int64))
                signed += signatures(grams, firsts)
            columns = [pa.array(np.concatenate(counts)), pa.array(np.concatenate(digests)), pa.array(signed, pa.binary())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *columns], names=["doc_id", "n_shingles", "digest", "signature"]
            )

    return run


def size_classes(percent: int, largest: int) -> list[tuple[int, int, int]]:
    """(first size, most differing elements, parts) of each size class.

    A class holds the smaller set of a pair; its partner is in the same class
    or the next. There are a few more parts than the elements that may differ,
    so that parts which are empty in both sets cannot be all that they share.
    """
    out, first = [], 1
    while first <= largest:
        following = first * 100 // percent + 1
        smaller = following - 1
        together = smaller + smaller * 100 // percent
        differ = together * (100 - percent) // (100 + percent)
        spare = 1 + differ // 24
        out.append((first, differ, differ + 1 + spare))
        first = following
    return out


def _parts(grams, firsts, parts, klass, seed) -> tuple[np.ndarray, np.ndarray]:
    """(set number, key) of every non-empty part of the given sets.

    ``parts`` and ``klass`` hold a value per set; the class is part of the key.
    """
    sizes = np.diff(firsts)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    place = grams if seed == 0 else mix(grams ^ _SEEDS[seed])
    part = ((place >> _U(32)) * np.repeat(parts, sizes).astype(_U)) >> _U(32)
    if seed:
        order = np.lexsort((part, owner))
        owner, part, grams = owner[order], part[order], grams[order]
    begins = np.ones(len(grams), dtype=bool)
    begins[1:] = (part[1:] != part[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(begins)
    own = owner[at]
    sums = _sums(mix(grams ^ _SEEDS[1]), np.append(at, len(grams)))
    label = (klass[own].astype(_U) << _U(40)) + (_U(seed) << _U(36)) + part[at]
    return own, mix(sums + mix(label + _SEEDS[2]))


def _keys(grams: np.ndarray, firsts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(set number, key) such that any two linked, different sets share a key."""
    sizes = np.diff(firsts)
    classes = size_classes(percent, int(sizes.max(initial=0)))
    starts = np.array([c[0] for c in classes])
    differ = np.array([c[1] for c in classes])
    parts = np.array([c[2] for c in classes])
    own = np.searchsorted(starts, sizes, side="right") - 1
    owners, keys = [np.zeros(0, np.int64)], [np.zeros(0, _U)]
    for step in (0, 1):
        klass = own - step
        # Sets of a class whose pairs may not differ at all link only when equal.
        chosen = np.flatnonzero((klass >= 0) & (sizes > 0))
        chosen = chosen[differ[klass[chosen]] > 0]
        for seed in range(len(_SEEDS)):
            if not len(chosen):
                break
            lengths = sizes[chosen]
            at = np.repeat(firsts[:-1][chosen] - np.cumsum(lengths) + lengths, lengths)
            inner = np.concatenate([[0], np.cumsum(lengths)])
            number, key = _parts(
                grams[at + np.arange(len(at))], inner, parts[klass[chosen]], klass[chosen], seed
            )
            owners.append(chosen[number])
            keys.append(key)
            # A set with too many empty parts is also cut by another hash, and
            # if every hash leaves too many, such sets share one key.
            filled = np.bincount(number, minlength=len(chosen))
            k = klass[chosen]
            chosen = chosen[parts[k] - filled > parts[k] - differ[k] - 1]
        if len(chosen):
            owners.append(chosen)
            keys.append(mix(klass[chosen].astype(_U) + _SEEDS[1]))
    return np.concatenate(owners), np.concatenate(keys)


def _emit_keys(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = np.zeros(0, _U)
            for grams, firsts in _sets(batch.column("text"), size):
                digests = _digests(grams, firsts)
                # Copies within a batch emit their keys once.
                fresh, at = np.unique(digests, return_index=True)
                at = at[~np.isin(fresh, seen)]
                seen = np.union1d(seen, fresh)
                first_only = np.zeros(len(digests), dtype=bool)
                first_only[at] = True
                owner, key = _keys(grams, firsts, percent)
                keep = first_only[owner]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key[keep].view(np.int64)), pa.array(digests[owner[keep]].view(np.int64))],
                    names=["key", "digest"],
                )

    return run


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(smallest class of a key, class of the key), from rows sorted by key and class.

    Rows are streamed, so a key that very many classes share needs no memory.
    """
    key, hub = None, None
    for batch in batches:
        keys = batch.column("key").to_numpy()
        classes = batch.column("digest").to_numpy()
        if not len(keys):
            continue
        begins = np.ones(len(keys), dtype=bool)
        begins[1:] = keys[1:] != keys[:-1]
        at = np.flatnonzero(begins)
        hubs = classes[at].copy()
        if keys[0] == key:
            hubs[0] = hub
        hubs_of_rows = np.repeat(hubs, np.diff(np.append(at, len(keys))))
        key, hub = keys[-1], hubs_of_rows[-1]
        differ = hubs_of_rows != classes
        pairs = np.unique(np.stack([hubs_of_rows[differ], classes[differ]]), axis=1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(pairs[0]), pa.array(pairs[1])], names=["hub", "digest"]
        )


def _folded(signature: bytes, words: int) -> np.ndarray:
    bits = np.frombuffer(signature, dtype=_U)
    while len(bits) > words:
        bits = bits[: len(bits) // 2] ^ bits[len(bits) // 2 :]
    return bits


def close_groups(sizes: np.ndarray, signed: list[bytes], percent: int) -> np.ndarray:
    """A group number per set, given by ascending size with their signatures.

    Sets that link are always in one group; others seldom are.
    """
    group = np.arange(len(sizes))
    ends = np.searchsorted(sizes, sizes * 100 // percent, side="right")
    words = np.array([len(s) // 8 for s in signed])
    for width in np.unique(words):
        first, end = np.searchsorted(words, [width, width + 1])
        bits = np.stack([_folded(s, width) for s in signed[first : ends[end - 1]]], axis=1)
        for i in range(first, end):
            others = slice(i + 1, ends[i])
            differ = np.bitwise_count(bits[:, i + 1 - first : ends[i] - first] ^ bits[:, i - first, None])
            least = differ.sum(axis=0, dtype=np.int64)
            # Linked sets differ in at most this part of their elements.
            close = least * (100 + percent) <= (sizes[others] + sizes[i]) * (100 - percent)
            joined = np.unique(group[others][close])
            if len(joined) and (joined != group[i]).any():
                group[np.isin(group, joined)] = group[i]
    return group


def _part_by_signature(percent: int):
    """(smallest class of a group, class of the group) for the close groups of every
    meeting; rows come sorted by meeting and size."""

    def groups(members) -> pa.RecordBatch:
        sizes, digests, signed = zip(*members, strict=True)
        classes = np.array(digests, dtype=np.int64)
        _, group, counts = np.unique(
            close_groups(np.array(sizes, dtype=np.int64), signed, percent), return_inverse=True, return_counts=True
        )
        smallest = np.full(len(counts), np.iinfo(np.int64).max)
        np.minimum.at(smallest, group, classes)
        several = counts[group] > 1
        return pa.RecordBatch.from_arrays(
            [pa.array(smallest[group][several]), pa.array(classes[several])], names=["hub", "digest"]
        )

    return _each_meeting(lambda meeting, members: groups(members), "size", "digest", "signature")


def _each_meeting(found: Callable[[tuple, list], pa.RecordBatch], *columns: str):
    """``found(meeting, members)`` for every meeting of several; rows come sorted by meeting.

    Meetings are mostly small, so their results leave together.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        meeting, members = None, []
        for batch in batches:
            ready = []
            for hub, low, high, *member in zip(
                *(batch.column(c).to_pylist() for c in ("hub", "low", "high", *columns)), strict=True
            ):
                if (hub, low, high) != meeting:
                    if len(members) > 1:
                        ready.append(found(meeting, members))
                    meeting, members = (hub, low, high), []
                members.append(member)
            if ready:
                yield pa.concat_batches(ready)
        if len(members) > 1:
            yield found(meeting, members)

    return run


def _close_classes(links: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """``links``, (hub, class) pairs, between classes whose signatures are close: each class
    with the smallest one of its group."""
    members = links.union(links.select("hub", F.col("hub").alias("digest")).distinct()).join(classes, "digest")
    blocks = members.groupBy("hub").agg(
        F.ceil(F.sum(F.col("size") + SET_COST) / F.lit(BLOCK_SIGNED)).cast("int").alias("blocks")
    )
    mine = F.pmod("digest", "blocks").cast("int")
    paired = members.join(blocks, "hub").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return (
        paired.select(
            "hub", F.least(mine, "other").alias("low"), F.greatest(mine, "other").alias("high"), "size", "digest", "signature"
        )
        .repartition("hub", "low", "high")
        .sortWithinPartitions("hub", "low", "high", "size")
        .mapInArrow(_part_by_signature(percent), "hub long, digest long")
        .distinct()
    )


def _attach_sets(size: int):
    """One row per class and pair of blocks, with the class's n-gram hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hubs = batch.column("hubs").to_pylist()
            ids = batch.column("doc_id").to_pylist()
            expected = batch.column("digest").to_numpy()
            row = 0
            for grams, firsts in _sets(batch.column("text"), size):
                digests = _digests(grams, firsts).view(np.int64)
                out: dict[str, list] = {"hub": [], "low": [], "high": [], "doc_id": [], "grams": []}
                for i, digest in enumerate(digests):
                    # Of several rows with one id, only the class's own text counts.
                    for hub in hubs[row] if digest == expected[row] else []:
                        mine = int(_U(digest.view(_U)) % _U(hub["blocks"]))
                        for other in range(hub["blocks"]):
                            out["hub"].append(hub["hub"])
                            out["low"].append(min(mine, other))
                            out["high"].append(max(mine, other))
                            out["doc_id"].append(ids[row])
                            out["grams"].append(grams[firsts[i] : firsts[i + 1]].tobytes())
                    row += 1
                yield pa.RecordBatch.from_pydict(out, schema=_MEMBERS)

    return run


_MEMBERS = pa.schema(
    [("hub", pa.int64()), ("low", pa.int32()), ("high", pa.int32()), ("doc_id", pa.int64()), ("grams", pa.binary())]
)


def _join_trees(percent: int):
    """(document, group) for every meeting; rows come sorted by meeting."""

    def groups(meeting, members) -> pa.RecordBatch:
        sets = dict(members)
        ids = list(sets)
        found = linked_groups([np.frombuffer(sets[i], dtype=_U) for i in ids], percent)
        smallest: dict[int, int] = {}
        for i, g in zip(ids, found.tolist(), strict=True):
            smallest[g] = min(i, smallest.get(g, i))
        key = "/".join(map(str, meeting))
        rows = [(i, f"{key}/{smallest[g]}") for i, g in zip(ids, found.tolist(), strict=True)]
        return pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string())],
            names=["doc_id", "group"],
        )

    return _each_meeting(groups, "doc_id", "grams")


def similar_components(docs: DataFrame, ngram: int = 4, percent: int = 85) -> DataFrame:
    """Each document's set size, class and component.

    ``docs`` needs ``doc_id`` (a whole number) and ``text``; other columns are
    ignored. Returns one row per input row: ``doc_id, n_shingles, class_id``
    (smallest id with an equal set) and ``component_id`` (smallest id that links
    reach). Without words, both are the document's own id.
    """
    spark = docs.sparkSession
    scratch = new_run_dir(spark, "ngram-join")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    described = _stored(
        texts.mapInArrow(_describe(ngram), "doc_id long, n_shingles long, digest long, signature binary"),
        f"{scratch}/described",
    )
    classes = _stored(
        described.where("n_shingles > 0 and doc_id is not null")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("class_id"),
            F.max("n_shingles").alias("size"),
            F.first("signature").alias("signature"),
        ),
        f"{scratch}/classes",
    )
    keys = texts.where("doc_id is not null").mapInArrow(
        _emit_keys(ngram, percent), "key long, digest long"
    )
    links = (
        keys.repartition("key")
        .sortWithinPartitions("key", "digest")
        .mapInArrow(_meetings, "hub long, digest long")
        .distinct()
    )
    links = _stored(links, f"{scratch}/links")
    members = _stored(_close_classes(links, classes, percent), f"{scratch}/close").join(
        classes.drop("signature"), "digest"
    )
    blocks = members.groupBy("hub").agg(
        F.ceil(F.sum("size") / F.lit(BLOCK_NGRAMS)).cast("int").alias("blocks")
    )
    wanted = (
        members.join(blocks, "hub")
        .groupBy("class_id", "digest")
        .agg(F.collect_list(F.struct("hub", "blocks")).alias("hubs"))
    )
    groups = _stored(
        texts.join(wanted, texts["doc_id"] == wanted["class_id"])
        .select("doc_id", "text", "digest", "hubs")
        .mapInArrow(_attach_sets(ngram), "hub long, low int, high int, doc_id long, grams binary")
        .repartition("hub", "low", "high")
        .sortWithinPartitions("hub", "low", "high")
        .mapInArrow(_join_trees(percent), "doc_id long, group string"),
        f"{scratch}/groups",
    )
    merged = connected_by_keys(groups.select("doc_id"), groups, "doc_id", "group")
    components = classes.join(
        merged.withColumnRenamed("doc_id", "class_id"), "class_id", "left"
    ).select("digest", "class_id", F.coalesce("cluster_id", "class_id").alias("component_id"))
    known = F.col("n_shingles") > 0
    return described.join(components, "digest", "left").select(
        "doc_id",
        "n_shingles",
        F.when(known & F.col("doc_id").isNotNull(), F.col("class_id")).otherwise(F.col("doc_id")).alias("class_id"),
        F.when(known & F.col("doc_id").isNotNull(), F.col("component_id"))
        .otherwise(F.col("doc_id"))
        .alias("component_id"),
    )


def _stored(df: DataFrame, path: str) -> DataFrame:
    """Write once to the shared folder and read back, so that later steps and
    recomputed tasks start from the files."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def one_of_each_group(docs: DataFrame, ngram: int = 4, percent: int = 85) -> DataFrame:
    """``docs`` with only the smallest id of each component.

    Rows without an id or without words stay.
    """
    found = similar_components(docs, ngram, percent)
    others = found.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of the ``documents`` table at 85 % of four-word shingles."""
    return similar_components(spark.read.parquet(f"{data_dir}/documents.parquet"))
