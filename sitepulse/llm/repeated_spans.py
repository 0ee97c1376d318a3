"""Removing passages that occur more than once anywhere in a collection.

Equal passages of ``length`` bytes are brought together by their anchors: the
smallest hash of 32 bytes within each window of that length lies at the same place
in every copy. Anchors with an equal hash form a group, and an anchor's context,
all windows that hold it, is looked at only if the group has several different
contexts; equal contexts need no look.

Windows of a group are put into suffix order by fingerprints, and the previous and
next positions in it tell whether a window has an earlier match, the threshold that a
longest-previous-factor array is cut at. Later copies can be removed while the first is
kept, or all copies. Neighbouring windows share most of their bytes, so they are first
compared in ranges: a range whose common bytes occur nowhere else is done, and so is one
that equals an earlier range as a whole. Only the others are divided further, down to
single windows. Spark keeps the order range by range, so no task holds a whole group;
equal rows may then lie on both sides of a border, and one row per side tells what its
neighbours end and begin with.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitepulse.llm.ragged import release_memory
from sitepulse.llm.stored import store

#: Bytes of a passage that counts as repeated.
LENGTH = 200
#: How many neighbouring windows are compared at once, step by step; each divides the one before it.
WIDTHS = (25, 5, 1)
#: Bytes of a document that are read at once; a place within them fits 24 bits.
PIECE_BYTES = 8 << 20

GRAM = 32
PRIMES = tuple(np.uint64(p) for p in (
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5,
))


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the 32 bytes from each place on."""
    n = len(data) - GRAM + 1
    words = np.ndarray(len(data) - 7, dtype="<u8", buffer=data, strides=(1,))
    out = words[:n] * PRIMES[0]
    for k in range(1, 4):
        out ^= out >> np.uint64(31)
        out += words[8 * k : 8 * k + n] * PRIMES[k]
    out ^= out >> np.uint64(32)
    out *= PRIMES[4]
    out ^= out >> np.uint64(29)
    return out


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the smallest hash in each window of ``length`` bytes, and the hashes."""
    places, hashes, last = [], [], -1
    for start in range(0, max(len(data) - length + 1, 0), PIECE_BYTES):
        piece = data[start : start + PIECE_BYTES + length - 1]
        found, values = _piece_anchors(piece, length)
        fresh = found + start > last
        places.append(found[fresh] + start)
        hashes.append(values[fresh])
        last = max(last, int(found[-1]) + start)
    if not places:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    return np.concatenate(places), np.concatenate(hashes)


def _piece_anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    span = length - GRAM + 1
    hashes = gram_hashes(data)
    n = len(hashes)
    low = np.uint64((1 << 24) - 1)
    # The place in the low bits makes the first of equal hashes the smallest.
    keys = np.full(-(-n // span) * span, np.iinfo(np.uint64).max, dtype=np.uint64)
    keys[:n] = (hashes & ~low) | np.arange(n, dtype=np.uint64)
    rows = keys.reshape(-1, span)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(back[: n - span + 1], ahead[span - 1 : n])
    places = (least & low).astype(np.int64)
    places = places[np.diff(places, prepend=-1) != 0]
    return places, hashes[places]


def _find_anchors(length: int):
    """Rows (document key, place, gram, context) of each text."""
    before = length - GRAM

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, places, grams, contexts = [], [], [], []
            for key, text in zip(batch.column("key").to_pylist(), batch.column("text")):
                if text.as_buffer() is None or text.as_buffer().size < length:
                    continue
                raw = memoryview(text.as_buffer())
                at, hashes = anchors(np.frombuffer(raw, dtype=np.uint8), length)
                keys.append(np.full(len(at), key))
                places.append(at)
                grams.append(hashes)
                # The seed tells contexts apart that the start of a text cuts short.
                contexts.append(np.fromiter(
                    (xxhash.xxh64_intdigest(raw[max(0, a - before) : a + length], min(a, before)) for a in at.tolist()),
                    dtype=np.uint64, count=len(at),
                ))
            if keys:
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate(keys)),
                        pa.array(np.concatenate(places).astype(np.int32)),
                        pa.array(np.concatenate(grams).view(np.int64)),
                        pa.array(np.concatenate(contexts).view(np.int64)),
                    ],
                    ["key", "place", "gram", "context"],
                )
        release_memory()

    return apply


@lru_cache(maxsize=2)
def _powers(base: int, count: int) -> np.ndarray:
    """Powers of ``base`` from the zeroth on, modulo 2 ** 64."""
    powers = np.full(count, base, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def fingerprints(data: np.ndarray, spans: list[tuple[np.ndarray, np.ndarray]]) -> list[np.ndarray]:
    """Fingerprints of the bytes from each begin to its end, at least 32 of them, for each pair of begins and ends."""
    # A power of two lets batches of about the same size share their tables.
    count, base = 1 << len(data).bit_length(), int(PRIMES[0])
    hashes = gram_hashes(data)
    hashes *= _powers(base, count)[: len(hashes)]
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes, out=sums[1:])
    # Dividing by the power of the first place makes the sum independent of it.
    inverse = _powers(pow(base, -1, 1 << 64), count)
    return [(sums[ends - GRAM + 1] - sums[begins]) * inverse[begins] for begins, ends in spans]


RANGE_TYPE = "gram long, begin int, core long, whole long, key long, place int"
#: Order in which equal ranges are neighbours, the first occurrence in front.
RANGE_ORDER = ("gram", "begin", "core", "whole", "key", "place")


def _list_ranges(length: int, parent: int, width: int):
    """Divide ranges of ``parent`` windows into such of ``width``.

    ``begin`` is the start of a range's first window, relative to the anchor. ``core``
    stands for the bytes that all its windows share, ``whole`` for all bytes of those
    windows that the text has.
    """
    steps = np.arange(0, parent, width)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for b in batches if b.num_rows):
            texts = batch.column("bytes").to_pylist()
            sizes = np.array([len(t) for t in texts])
            left = batch.column("left").to_numpy().astype(np.int64)
            anchor = np.cumsum(sizes) - sizes + left
            ranges = batch.column("begins")
            owner = np.repeat(np.arange(len(texts)), pc.list_value_length(ranges).to_numpy() * len(steps))
            begin = (ranges.flatten().to_numpy().astype(np.int64)[:, None] + steps).ravel()
            last = np.minimum(begin + width - 1, 0)
            # Windows that the start or the end of the text cuts off don't exist.
            low = np.maximum(begin, -left[owner])
            high = np.minimum(last, (sizes - left)[owner] - length)
            some = low <= high
            owner, begin, last, low, high = (c[some] for c in (owner, begin, last, low, high))
            at, data = anchor[owner], np.frombuffer(b"".join(texts), dtype=np.uint8)
            core, whole = fingerprints(data, [(at + last, at + begin + length), (at + low, at + high + length)])
            # In periodic text, equal bytes may start at another distance from the anchor.
            whole ^= low.astype(np.uint64) * PRIMES[1]
            gram, key, place = (batch.column(c).to_numpy()[owner] for c in ("gram", "key", "place"))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in (gram, begin.astype(np.int32), core.view(np.int64), whole.view(np.int64), key, place)],
                list(RANGE_ORDER),
            )
        release_memory()

    return apply


#: What two neighbours have in common.
NOTHING, CORE, WHOLE = 0, 1, 2


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each range shares with the one before it and the one after it; null at the ends of the partition."""
    # The last row waits for the next batch, with what is known of the row before it.
    waiting, before = None, None
    for batch in (b for b in batches if b.num_rows):
        table = pa.Table.from_batches([batch] if waiting is None else [waiting, batch]).combine_chunks()
        gram, begin, core, whole = (table.column(c).to_numpy() for c in RANGE_ORDER[:4])
        same = (gram[1:] == gram[:-1]) & (begin[1:] == begin[:-1]) & (core[1:] == core[:-1])
        shared = pa.array(same.astype(np.int32) + (same & (whole[1:] == whole[:-1])))
        if len(same):
            known = pa.concat_arrays([pa.array([before], pa.int32()), shared[:-1]])
            rows = table.slice(0, len(same)).append_column("before", known).append_column("after", shared)
            yield from rows.to_batches()
            before = shared[-1].as_py()
        waiting = table.slice(len(same)).to_batches()[0]
    if waiting is not None:
        yield pa.RecordBatch.from_arrays(
            [*waiting.columns, pa.array([before], pa.int32()), pa.array([None], pa.int32())],
            [*waiting.schema.names, "before", "after"],
        )


def neighbours_in_order(ranges: DataFrame, path: str) -> DataFrame:
    """Ranges that share their core with another: ``key``, ``place``, ``begin``, ``before`` and ``after``.

    ``before`` and ``after`` tell what a range shares with its neighbours. Ranges are dealt
    to partitions by their order, so very many equal ones fill several partitions. Only the
    first and last row of each partition need its neighbours.
    """
    at_border = F.col("before").isNull() | F.col("after").isNull()
    ordered = store(
        ranges.repartitionByRange(*RANGE_ORDER).sortWithinPartitions(*RANGE_ORDER)
        .mapInArrow(_compare_neighbours, f"{RANGE_TYPE}, before int, after int")
        .filter(at_border | (F.col("before") + F.col("after") > NOTHING))
        .select("key", "place", "begin", "before", "after", F.when(at_border, F.struct("gram", "core", "whole")).alias("border")),
        path,
    )
    # At most two rows a partition, in the order of the partitions.
    across = Window.orderBy("border.gram", "begin", "border.core", "border.whole", "key", "place")
    core, whole = F.struct("border.gram", "begin", "border.core"), F.struct("border", "begin")

    def shared(neighbour) -> Column:
        return F.when(neighbour(whole).over(across) == whole, WHOLE).when(neighbour(core).over(across) == core, CORE).otherwise(NOTHING)

    borders = ordered.filter("border is not null").select(
        "key", "place", "begin",
        F.coalesce("before", shared(F.lag)).alias("before"), F.coalesce("after", shared(F.lead)).alias("after"),
    )
    return ordered.filter("border is null").drop("border").unionByName(borders.filter(F.col("before") + F.col("after") > NOTHING))


def repeated_spans(texts: DataFrame, workspace: str, length: int = LENGTH, keep_first: bool = False) -> DataFrame:
    """Spans to remove from each text: ``(key, spans)`` with begin and end in bytes.

    ``texts`` has a 64-bit ``key`` per document and its ``text``. Every window of
    ``length`` bytes that occurs twice or more is removed; with ``keep_first`` its
    first occurrence, by key and place, stays.
    """
    before = length - GRAM
    found = store(
        texts.mapInArrow(_find_anchors(length), "key long, place int, gram long, context long"), f"{workspace}/anchors"
    )
    # Anchors that occur once go here, so the joins below move fewer rows. Storing
    # the grams first lets Spark split one that very many anchors share.
    grams = found.groupBy("gram").agg(F.count("*").alias("n")).filter("n > 1").select("gram")
    repeated = store(found.join(store(grams, f"{workspace}/grams"), "gram"), f"{workspace}/repeated")
    # Equal contexts are one from here on; the first of them stands for all.
    contexts = store(
        repeated.groupBy("gram", "context").agg(F.count("*").alias("n"), F.min(F.struct("key", "place")).alias("first")),
        f"{workspace}/contexts",
    )

    matches = store(_context_matches(texts, contexts, workspace, length), f"{workspace}/matches")
    copies = contexts.filter("n > 1").select("gram", "context", "first")
    is_first = F.struct("key", "place") == F.col("first")
    copied = repeated.join(copies, ["gram", "context"])
    if keep_first:
        copied = copied.filter(~is_first)
        matches = matches.filter("earlier")
    return (
        copied.select("key", "place", F.lit(-before).alias("begin"), F.lit(length).alias("end"))
        .unionByName(matches.drop("earlier"))
        .groupBy("key")
        .agg(F.collect_list(F.struct((F.col("place") + F.col("begin")).alias("begin"), (F.col("place") + F.col("end")).alias("end"))).alias("spans"))
    )


def _context_matches(texts: DataFrame, contexts: DataFrame, workspace: str, length: int) -> DataFrame:
    """Matching windows between the different contexts of each group, at their first occurrence."""
    before = length - GRAM
    # Stored, so that Spark can split the contexts of one gram in the join.
    several = store(contexts.groupBy("gram").agg(F.count("*").alias("n")).filter("n > 1").select("gram"), f"{workspace}/several")
    wanted = contexts.select("gram", "first.key", "first.place").join(several, "gram").groupBy("key").agg(
        F.collect_list(F.struct("gram", "place")).alias("wanted")
    )
    begin = F.greatest(F.col("place") - before, F.lit(0))
    around = store(
        texts.join(wanted, "key").select("key", F.encode("text", "UTF-8").alias("raw"), F.explode("wanted").alias("w"))
        .select("key", "raw", "w.*")
        .select(
            "gram", "key", "place", (F.col("place") - begin).alias("left"),
            F.substring("raw", begin + 1, F.col("place") + length - begin).alias("bytes"),
        ),
        f"{workspace}/surroundings",
    )
    matches = []
    open_ranges, parent = around.withColumn("begins", F.array(F.lit(-before))), before + 1
    for width in WIDTHS:
        ranges = open_ranges.mapInArrow(_list_ranges(length, parent, width), RANGE_TYPE)
        found = neighbours_in_order(ranges, f"{workspace}/ranges-{width}")
        end = F.least(F.col("begin") + width - 1, F.lit(0)) + length
        earlier = F.col("before") == WHOLE
        matches.append(
            found.filter(earlier | (F.col("after") == WHOLE)).select("key", "place", "begin", end.alias("end"), earlier.alias("earlier"))
        )
        # The first of equal ranges stands for all of them from here on.
        rest = found.filter(~earlier).groupBy("key", "place").agg(F.collect_list("begin").alias("begins"))
        open_ranges, parent = around.join(rest, ["key", "place"]), width
    return reduce(DataFrame.unionByName, matches)


REMOVAL_TYPE = "n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept string"


def remove_spans(texts: Column, spans: Column, with_text: bool = True) -> Column:
    """Cut byte spans out of each text; overlapping and touching spans are one.

    ``kept_sha256`` covers the remaining bytes. ``kept`` is the remaining text,
    without characters that a cut has broken, or null if ``with_text`` is false.
    """

    @F.arrow_udf(REMOVAL_TYPE)
    def apply(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, spans in batches:
            rows = []
            for text, cuts in zip(pc.fill_null(texts, ""), spans):
                raw = memoryview(text.as_buffer())
                size = len(raw)
                parts, at, removed, runs = [], 0, 0, 0
                if cuts.is_valid:
                    values = cuts.values
                    begins = np.maximum(values.field("begin").to_numpy(), 0)
                    ends = np.minimum(values.field("end").to_numpy(), size)
                    order = np.argsort(begins, kind="stable")
                    begins, reach = begins[order], np.maximum.accumulate(ends[order])
                    new = np.flatnonzero(np.append(True, begins[1:] > reach[:-1]))
                    stops = reach[np.append(new[1:], len(reach)) - 1]
                    for begin, end in zip(begins[new].tolist(), stops.tolist()):
                        parts.append(raw[at:begin])
                        removed, runs, at = removed + end - begin, runs + 1, end
                parts.append(raw[at:])
                kept = b"".join(parts)
                rows.append((size, removed, runs, hashlib.sha256(kept).hexdigest(), kept.decode(errors="ignore") if with_text else None))
            columns = list(zip(*rows)) or [[]] * 5
            kinds = [pa.int64()] * 3 + [pa.string()] * 2
            yield pa.StructArray.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], [p.split()[0] for p in REMOVAL_TYPE.split(", ")]
            )
        release_memory()

    return apply(texts, spans)


def without_repeats(
    spark: SparkSession, docs: DataFrame, workspace: str, length: int = LENGTH, keep_first: bool = False,
    with_text: bool = True,
) -> DataFrame:
    """Every input row as ``row`` with the struct ``removal`` of ``remove_spans``.

    A null or short text loses nothing. Rows that agree in id and text count as
    occurrences of their own. With ``keep_first`` a passage stays in the document with
    the smallest id; rows without an id come last, and equal ids in the order of the input.
    Rows, anchors, contexts and matches are written below ``workspace``.
    """
    rows = docs.select(F.struct("*").alias("row"))
    if keep_first:
        # Numbers of sorted rows are unique and in their order; stored, they stay the same.
        ordered = rows.withColumn("arrival", F.monotonically_increasing_id()).orderBy(
            F.col("row.doc_id").asc_nulls_last(), "arrival"
        )
        keyed = store(ordered.select("row", F.monotonically_increasing_id().alias("key")), f"{workspace}/rows")
    else:
        # Where all copies go, rows with the same key lose the same spans.
        keyed = rows.withColumn("key", F.xxhash64("row.doc_id", "row.text"))
    spans = repeated_spans(keyed.select("key", "row.text"), workspace, length, keep_first)
    return keyed.join(spans, "key", "left").select(
        "row", remove_spans(F.col("row.text"), F.col("spans"), with_text).alias("removal")
    )


def removal_report(spark: SparkSession, docs: DataFrame, workspace: str, length: int = LENGTH) -> DataFrame:
    """What is left of every document once all copies of repeated passages are gone.

    One row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and
    ``kept_sha256``. Other input columns are ignored.
    """
    return without_repeats(spark, docs.select("doc_id", "text"), workspace, length, with_text=False).select(
        "row.doc_id", "removal.*"
    ).drop("kept")
