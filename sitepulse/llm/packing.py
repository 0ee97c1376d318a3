"""Packing tokenised documents into fixed-length training sequences.

A document's ids are cut into full sequences from its start; what is left, its
tail, is shorter than a sequence. Tails are packed by minimum bin slack: for the
longest tail length still open, a subset-sum dynamic programme over a bitset
finds the lengths that fill the rest of the sequence best, backtracking gives
how many tails of each length to take, and the same filling is repeated for as
long as the lengths last. The programme sees only the number of tails of each
length, so planning takes the same memory on the driver for any number of
documents.

A length that no choice of others completes to a full sequence is set aside.
Those tails are laid end to end and cut at sequence borders, and what remains at
the very end is cut at powers of two, so no sequence needs padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import window as W

from sitepulse.llm.ragged import offsets_of, text_slices
from sitepulse.llm.word_bpe import SLICE_BYTES, task_encoder

#: Full sequences cut from documents are numbered from here on, by task.
TASK_SHIFT = 40

CUT_TYPE = (
    "doc_tokens long, task long, first_window long, window_crcs array<long>, "
    "tail_length int, tail_nth long, tail_crc long, tail_ids binary"
)


@dataclass
class Filling:
    """How sequences are filled from the counts of tail lengths.

    ``ranges`` rows: tails of ``length`` with rank in [``low``, ``high``) go to
    sequences from ``sequence`` on, ``each`` per sequence, starting at
    ``offset``. ``stream`` rows: tails with rank from ``low`` on lie end to end
    from position ``start`` of the stream that is cut at sequence borders.
    """

    sequences: int = 0
    stream_length: int = 0
    ranges: list[tuple[int, int, int, int, int, int]] = field(default_factory=list)
    stream: list[tuple[int, int, int]] = field(default_factory=list)


def best_filling(counts: dict[int, int], room: int) -> dict[int, int]:
    """Lengths and numbers of tails whose sum is as close to ``room`` as possible, never above.

    The bitset's bit s says that some choice sums to s. A length with n tails is
    tried in groups of 1, 2, 4 ... of them, which covers every number up to n.
    """
    reached, stages = 1, []
    mask = (1 << (room + 1)) - 1
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, group = min(counts[length], room // length), 1
        while left:
            group = min(group, left)
            stages.append((length, group, reached))
            reached |= (reached << (length * group)) & mask
            left -= group
            group *= 2
        if reached >> room & 1:
            break
    total, taken = reached.bit_length() - 1, {}
    for length, group, before in reversed(stages):
        if not before >> total & 1:
            total -= length * group
            taken[length] = taken.get(length, 0) + group
    return taken


def plan_filling(counts: dict[int, int], capacity: int) -> Filling:
    """Fill sequences of ``capacity`` tokens from the number of tails of each length."""
    left = {length: n for length, n in counts.items() if n > 0}
    used = dict.fromkeys(left, 0)
    plan = Filling()
    while left:
        longest = max(left)
        left[longest] -= 1
        taken = best_filling({x: n for x, n in left.items() if n}, capacity - longest)
        left[longest] += 1
        taken[longest] = taken.get(longest, 0) + 1
        if sum(length * n for length, n in taken.items()) < capacity:
            plan.stream.append((longest, used[longest], plan.stream_length))
            plan.stream_length += longest * left.pop(longest)
            continue
        times, offset = min(left[length] // n for length, n in taken.items()), 0
        for length, n in taken.items():
            low = used[length]
            used[length] += n * times
            plan.ranges.append((length, low, used[length], n, plan.sequences, offset))
            offset += length * n
            left[length] -= n * times
            if not left[length]:
                del left[length]
        plan.sequences += times
    return plan


def _nth_of_equal(values: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """For each value, how many equal ones came before it, in this task; updates ``seen``."""
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    starts = np.flatnonzero(np.diff(ordered, prepend=-1))
    runs = np.diff(np.append(starts, len(ordered)))
    nth = np.empty(len(values), dtype=np.int64)
    nth[order] = np.arange(len(values)) - np.repeat(starts, runs) + seen[ordered]
    seen[ordered[starts]] += runs
    return nth


def cut_documents(texts: Column, vocabulary: str, end_id: int, capacity: int) -> Column:
    """Encode each text, append ``end_id``, and cut the ids into full sequences and a tail."""

    @F.arrow_udf(CUT_TYPE)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with task_encoder(vocabulary) as encoder:
            context = TaskContext.get()
            task = context.partitionId() if context else 0
            seen, windows = np.zeros(capacity, dtype=np.int64), 0
            for batch in batches:
                parts = []
                for texts in text_slices(batch, SLICE_BYTES):
                    ids, offsets = encoder.encode(texts)
                    ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
                    offsets = offsets.astype(np.int64) + np.arange(len(offsets))
                    raw, lengths = memoryview(ids).cast("B"), np.diff(offsets)
                    full, tails = lengths // capacity, lengths % capacity
                    crcs = [
                        zlib.crc32(raw[4 * at : 4 * (at + capacity)])
                        for start, n in zip(offsets[:-1][full > 0].tolist(), full[full > 0].tolist())
                        for at in range(start, start + n * capacity, capacity)
                    ]
                    tail_ids = [raw[4 * (end - n) : 4 * end] for end, n in zip(offsets[1:].tolist(), tails.tolist())]
                    first = offsets_of(full)
                    parts.append(pa.StructArray.from_arrays(
                        [
                            pa.array(lengths),
                            pa.array(np.full(len(lengths), task, dtype=np.int64)),
                            pa.array(first[:-1] + windows),
                            pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(crcs, pa.int64())),
                            pa.array(tails.astype(np.int32)),
                            pa.array(_nth_of_equal(tails, seen)),
                            pa.array([zlib.crc32(x) for x in tail_ids], pa.int64()),
                            pa.array([bytes(x) for x in tail_ids], pa.binary()),
                        ],
                        fields=_arrow_fields(),
                    ))
                    windows += int(first[-1])
                yield pa.concat_arrays(parts) if parts else pa.array([], pa.struct(_arrow_fields()))

    return apply(texts)


def _arrow_fields() -> list[pa.Field]:
    kinds = [pa.int64()] * 3 + [pa.list_(pa.int64()), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    names = [part.split()[0] for part in CUT_TYPE.split(", ")]
    return [pa.field(name, kind) for name, kind in zip(names, kinds)]


def _ranked(cut: DataFrame) -> DataFrame:
    """Tails with their rank among all tails of the same length.

    Every task has numbered its own tails; adding the tails of earlier tasks
    makes the numbers global without bringing a length together in one task.
    """
    per_task = cut.groupBy("tail_length", "task").agg(F.count("*").alias("n"))
    earlier = W.Window.partitionBy("tail_length").orderBy("task").rowsBetween(
        W.Window.unboundedPreceding, -1
    )
    before = per_task.select(
        "tail_length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
    )
    return cut.join(before, ["tail_length", "task"]).withColumn("rank", F.col("before") + F.col("tail_nth"))


def _stream_borders(plan: Filling, capacity: int) -> tuple[int, list[tuple[int, int, int]]]:
    """Full sequences of the stream, and (number, start, end) of the powers of two after them."""
    full = plan.stream_length // capacity
    at, last = full * capacity, []
    for bit in reversed(range(capacity.bit_length())):
        if (plan.stream_length % capacity) >> bit & 1:
            last.append((full + len(last), at, at + (1 << bit)))
            at += 1 << bit
    return full, last


def pack(
    spark: SparkSession, docs: DataFrame, vocabulary: str, workspace: str,
    end_id: int = 1, capacity: int = 2048, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Pack every document into sequences of at most ``capacity`` tokens.

    One row per piece: document id, ``start`` (the document's ids before the
    piece), ``length``, ``ids_crc32`` of the piece's ids as little-endian
    unsigned 32-bit integers, ``doc_tokens`` with the end id, ``sequence_id`` and
    ``offset`` in that sequence. Sequence ids are unique, not consecutive.

    A null text counts as empty and holds the end id alone. Null and repeated
    document ids are carried along: each input row is packed once. Other input
    columns are ignored. The cut documents are written below ``workspace``.
    """
    path = f"{workspace}/cut"
    docs.select(
        F.col(id_column).alias("doc_id"),
        cut_documents(F.col(text_column), vocabulary, end_id, capacity).alias("cut"),
    ).select("doc_id", "cut.*").write.option("compression", "zstd").parquet(path)
    cut = spark.read.parquet(path)

    tails = cut.filter("tail_length > 0")
    # At most one row for each length below the capacity.
    counts = {r[0]: r[1] for r in tails.groupBy("tail_length").agg(F.count("*")).collect()}
    plan = plan_filling(counts, capacity)

    whole = cut.select(
        "doc_id", "doc_tokens", "task", "first_window", F.posexplode("window_crcs").alias("nth", "ids_crc32")
    ).select(
        "doc_id",
        (F.col("nth").cast("long") * capacity).alias("start"),
        F.lit(capacity).cast("long").alias("length"),
        "ids_crc32",
        "doc_tokens",
        (F.shiftleft(F.col("task") + 1, TASK_SHIFT) + F.col("first_window") + F.col("nth")).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )

    ranked = _ranked(tails.drop("tail_ids", "window_crcs", "first_window"))
    tail_start = F.col("doc_tokens") - F.col("tail_length")
    # Both plan tables are bounded by the capacity, not by the documents.
    ranges = spark.createDataFrame(
        plan.ranges, "tail_length int, low long, high long, each long, sequence long, at long"
    )
    nth = F.col("rank") - F.col("low")
    filled = (
        ranked.join(F.broadcast(ranges), "tail_length")
        .filter("rank >= low and rank < high")
        .select(
            "doc_id",
            tail_start.alias("start"),
            F.col("tail_length").cast("long").alias("length"),
            F.col("tail_crc").alias("ids_crc32"),
            "doc_tokens",
            (F.col("sequence") + F.floor(nth / F.col("each"))).alias("sequence_id"),
            (F.col("at") + nth % F.col("each") * F.col("tail_length")).alias("offset"),
        )
    )
    return whole.unionByName(filled).unionByName(_streamed(spark, ranked, cut, plan, capacity))


def _streamed(spark: SparkSession, ranked: DataFrame, cut: DataFrame, plan: Filling, capacity: int) -> DataFrame:
    """Pieces of the tails that lie end to end, cut at sequence borders."""
    full, last = _stream_borders(plan, capacity)
    stream = spark.createDataFrame(plan.stream, "tail_length int, low long, stream_start long")
    segment = "struct<number:bigint,from:bigint,to:bigint>"
    ends = F.from_json(F.lit(str([{"number": n, "from": a, "to": b} for n, a, b in last]).replace("'", '"')), f"array<{segment}>")
    placed = (
        ranked.join(F.broadcast(stream), "tail_length")
        .filter("rank >= low")
        .withColumn("from", F.col("stream_start") + (F.col("rank") - F.col("low")) * F.col("tail_length"))
        .withColumn("to", F.col("from") + F.col("tail_length"))
    )
    first, final = F.floor(F.col("from") / capacity), F.floor((F.col("to") - 1) / capacity)
    in_full = F.when(
        first < full,
        F.transform(
            F.sequence(first, F.greatest(first, F.least(final, F.lit(full - 1)))),
            lambda n: F.struct(n.alias("number"), (n * capacity).alias("from"), ((n + 1) * capacity).alias("to")),
        ),
    ).otherwise(F.array().cast(f"array<{segment}>"))
    in_last = F.filter(ends, lambda s: (s["from"] < F.col("to")) & (s["to"] > F.col("from")))
    pieces = placed.withColumn("segment", F.explode(F.concat(in_full.cast(f"array<{segment}>"), in_last))).select(
        "doc_id", "doc_tokens", "tail_length", "task", "tail_nth", "tail_crc",
        F.greatest("from", "segment.from").alias("piece_from"),
        F.least("to", "segment.to").alias("piece_to"),
        "from", "segment",
    )
    ids = cut.filter(F.col("tail_length").isin([length for length, _, _ in plan.stream])).select(
        "tail_length", "task", "tail_nth", "tail_ids"
    )
    skipped = F.col("piece_from") - F.col("from")
    length = F.col("piece_to") - F.col("piece_from")
    piece_ids = F.substring("tail_ids", (skipped * 4 + 1).cast("int"), (length * 4).cast("int"))
    return pieces.join(ids, ["tail_length", "task", "tail_nth"]).select(
        "doc_id",
        (F.col("doc_tokens") - F.col("tail_length") + skipped).alias("start"),
        length.alias("length"),
        F.crc32(piece_ids).alias("ids_crc32"),
        "doc_tokens",
        (F.col("segment.number") + plan.sequences).alias("sequence_id"),
        (F.col("piece_from") - F.col("segment.from")).alias("offset"),
    )
