"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints that differ in at most d bits agree in at least k - d of k
blocks of bits. Every fingerprint is therefore listed once for each choice of
k - d blocks, close pairs meet under a common choice, and their distance is then
verified. Copies share a fingerprint and are one entry from the start.

Very many near copies can share a choice of blocks. Such a group is dealt into
tiles, each pair of tiles is compared in a task of its own, and a task reports a
star per connected set instead of all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm.components import connected_components
from sitepulse.llm.ragged import offsets_of, release_memory, text_slices
from sitepulse.llm.stored import store

SEED = 42
BITS = 64
#: Words of a shingle, and most bits by which linked fingerprints differ.
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
#: Blocks the fingerprint is split into. With six, close pairs share three of
#: them, about 32 bits, so chance meetings stay rare up to billions of texts.
BLOCKS = 6
#: Fingerprints of one tile.
TILE = 2000
SLICE_BYTES = 1 << 20


def fingerprints_of(texts: pa.Array, shingle: int) -> np.ndarray:
    """Fingerprint of each text, as unsigned 64-bit integers."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    owner = pc.list_parent_indices(split).to_numpy(zero_copy_only=False)
    words = split.flatten()
    lengths = pc.binary_length(words).to_numpy(zero_copy_only=False)
    owner, words = owner[lengths > 0], words.filter(pa.array(lengths > 0))
    lengths = lengths[lengths > 0].astype(np.int64)
    # All words with one space between them; a shingle is a slice of these bytes.
    everything = pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words)
    data = memoryview(pc.binary_join(everything, " ")[0].as_buffer())
    begins = offsets_of(lengths + 1)[:-1]
    counts = np.bincount(owner, minlength=len(texts))
    first = offsets_of(counts)[:-1]
    place = np.arange(len(owner)) - first[owner]
    # A text with fewer words than a shingle has one shingle of all its words.
    starts = np.flatnonzero(place <= np.maximum(counts[owner] - shingle, 0))
    last = starts + np.minimum(counts[owner[starts]], shingle) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(data[a:b], SEED) for a, b in zip(begins[starts].tolist(), (begins + lengths)[last].tolist())),
        dtype="<u8", count=len(starts),
    )
    out = np.zeros(len(texts), dtype="<u8")
    if len(hashes):
        owners, begin = np.unique(owner[starts], return_index=True)
        n = np.diff(np.append(begin, len(hashes)))
        out[owners] = np.packbits(2 * count_bits(hashes, begin) > n[:, None], axis=1, bitorder="little").view("<u8").ravel()
    return out


def count_bits(hashes: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """How often each of the 64 bits is set in each run of hashes; runs start at ``begin``.

    Every eighth bit is added in a byte of its own, eight at a time, over at most
    255 hashes, which a byte can count.
    """
    pieces = np.union1d(begin, np.arange(0, len(hashes), 255))
    sums = np.empty((len(pieces), 8, 8), dtype=np.uint8)
    for bit in range(8):
        lanes = (hashes >> np.uint64(bit)) & np.uint64(0x0101010101010101)
        sums[:, :, bit] = np.add.reduceat(lanes, pieces).view(np.uint8).reshape(-1, 8)
    return np.add.reduceat(sums.reshape(-1, 64), np.searchsorted(pieces, begin), axis=0, dtype=np.int64)


def fingerprint(texts: Column, shingle: int = SHINGLE_WORDS) -> Column:
    """SimHash of each whole text's word shingles; 0 for a text that is null or has no word."""

    @F.arrow_udf("long")
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [fingerprints_of(part, shingle) for part in text_slices(batch, SLICE_BYTES)]
            yield pa.array(np.concatenate(parts).view("<i8") if parts else [], pa.int64())
        release_memory()

    return apply(texts)


def block_masks(max_distance: int, blocks: int) -> list[int]:
    """Bit masks of every choice of blocks that a close pair may have in common."""
    edges = [round(k * BITS / blocks) for k in range(blocks + 1)]
    each = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(choice) for choice in combinations(each, blocks - max_distance)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def _stars(groups: np.ndarray, values: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the close values of each group; equal groups are adjacent."""
    left, right, at, step = [], [], np.arange(len(values)), 0
    while len(at):
        step += 1
        at = at[at + step < len(values)]
        at = at[groups[at] == groups[at + step]]
        near = at[np.bitwise_count(values[at] ^ values[at + step]) <= max_distance]
        left.append(near)
        right.append(near + step)
    a, b = (np.concatenate(x) if x else np.zeros(0, dtype=np.int64) for x in (left, right))
    root = np.arange(len(values))
    while len(a):
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        root = root[root]
        if (root == before).all():
            break
    linked = np.flatnonzero(root != np.arange(len(values)))
    return values[linked], values[root[linked]]


def _link_groups(max_distance: int):
    """Links within runs of equal keys; a run may continue in the next batch."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)

        def links(upto: int) -> pa.RecordBatch:
            a, b = _stars(keys[:upto], values[:upto], max_distance)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            keys = np.concatenate([keys, batch.column("task_key").to_numpy()])
            values = np.concatenate([values, batch.column("value").to_numpy().view(np.uint64)])
            last = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            if last:
                yield links(last)
                keys, values = keys[last:], values[last:]
        yield links(len(keys))

    return apply


def near_links(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE, blocks: int = BLOCKS) -> DataFrame:
    """Links ``(a, b)`` that connect all values of ``value`` within ``max_distance`` bits.

    ``fingerprints`` holds each value once. Any two values that close are joined
    by a path of links; not every close pair has a link of its own.
    """
    masks = F.array(*[F.lit(m).cast("long") for m in block_masks(max_distance, blocks)])
    entries = fingerprints.select("value", F.posexplode(masks).alias("choice", "mask")).select(
        "value", F.xxhash64("choice", F.col("value").bitwiseAND(F.col("mask"))).alias("bucket")
    )
    shared = entries.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    tiles = F.ceil(F.col("n") / TILE)
    own = F.pmod(F.xxhash64("value"), F.col("tiles"))
    return (
        entries.join(shared, "bucket")
        .withColumn("tiles", tiles)
        .select("value", "bucket", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other"))
        .select(
            F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("task_key"), "value"
        )
        .repartition("task_key")
        .sortWithinPartitions("task_key")
        .mapInArrow(_link_groups(max_distance), "a long, b long")
        .distinct()
    )


def near_duplicates(
    spark: SparkSession, docs: DataFrame, workspace: str, shingle: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Fingerprint of every document and the component of near-duplicates it belongs to.

    One row per input row, repeats included: ``doc_id``, ``fingerprint`` as 16
    hexadecimal digits, and ``component_id``, the smallest document id reachable
    over links of at most ``max_distance`` bits. Null ids never name a component;
    one that has no other ids gets null. Other input columns are ignored.
    Fingerprints and links are written below ``workspace``.
    """
    marked, rooted = _rooted(spark, docs, workspace, shingle, max_distance, id_column, text_column)
    named = rooted.join(rooted.groupBy("root").agg(F.min("smallest").alias("component_id")), "root")
    return marked.join(named.select("value", "component_id"), "value").select(
        "doc_id", F.lpad(F.lower(F.hex("value")), 16, "0").alias("fingerprint"), "component_id"
    )


def _rooted(
    spark: SparkSession, docs: DataFrame, workspace: str, shingle: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE, id_column: str = "doc_id", text_column: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Id and fingerprint of each row; smallest id and root of each fingerprint."""
    marked = store(
        docs.select(F.col(id_column).alias("doc_id"), fingerprint(F.col(text_column), shingle).alias("value")),
        f"{workspace}/fingerprints",
    )
    smallest = marked.groupBy("value").agg(F.min("doc_id").alias("smallest"))
    roots = connected_components(near_links(smallest.select("value"), max_distance), f"{workspace}/links")
    return marked, smallest.join(roots, smallest["value"] == roots["node"], "left").select(
        "value", "smallest", F.coalesce("root", "value").alias("root")
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, workspace: str) -> DataFrame:
    """``docs`` with one document of each component of near-duplicates, the one with the smallest id.

    Different texts may share an id; each is judged by its own component. Documents
    without an id cannot be told apart and all stay.
    """
    marked, rooted = _rooted(spark, docs, workspace)
    chosen = rooted.filter("smallest is not null").groupBy("root").agg(
        F.min(F.struct(F.col("smallest").alias("doc_id"), "value")).alias("first")
    ).select("first.*")
    # Only texts that share an id need their fingerprint again; the others have 0 on both sides.
    ids = marked.groupBy("doc_id").agg((F.min("value") != F.max("value")).alias("shared"))
    kept = store(
        chosen.join(ids, "doc_id").select("doc_id", "shared", F.when(F.col("shared"), F.col("value")).otherwise(0).alias("value")),
        f"{workspace}/kept",
    )
    rows = docs.filter("doc_id is not null").select("doc_id", F.struct("*").alias("row"))
    told = rows.join(kept.select("doc_id", "shared").distinct(), "doc_id").select(
        "doc_id", "row", fingerprint(F.when(F.col("shared"), F.col("row.text"))).alias("value")
    )
    return (
        told.join(kept.select("doc_id", "value"), ["doc_id", "value"], "left_semi").dropDuplicates(["doc_id", "value"])
        .select("row.*").unionByName(docs.filter("doc_id is null"))
    )
