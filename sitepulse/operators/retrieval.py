"""Exact nearest-neighbour search of question vectors against stored points,
and turning the hits into answer context.

The stored points stay where they are. Questions go to them in blocks of bounded
size: every task that reads points has the whole block, rules out groups of points by a
bound on their scores and keeps each question's top k of the others in place. Only these
hits are shuffled, to the overall top k of each question.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import ROUND_HALF_UP, Decimal
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitepulse.functions import serialize
from sitepulse.operators import documents
from sitepulse.session import new_workspace, ship_package
from sitepulse.sinks.tables import read_table, write_table

# Decimals kept in similarity scores (see ``_Search``).
SCORE_DECIMALS = 12
# Different questions sent to the points at once (25 MB of 384 numbers each), and compared with them at once.
QUESTIONS_PER_BLOCK = 8_000
QUESTIONS_PER_STEP = 1_000
# Points compared at once, and points that share one bound.
POINTS_PER_STEP = 4_000
POINTS_PER_BOUND = 8
# Share of the groups from which on all points are compared.
MOST_GROUPS = 0.1
# Products of single numbers held at once.
PRODUCTS_PER_STEP = 2_000_000

HIT_TYPE = "question_id long, point_id string, score double"


def usable_vector(v: Column) -> Column:
    """Non-NULL, non-empty, non-zero vector."""
    return (
        v.isNotNull()
        & (F.size(v) > 0)
        & F.exists(v, lambda x: x != 0)
    )


def _unit(rows: pa.Array, count: int) -> np.ndarray:
    """Vectors of one length as rows of a matrix, scaled to length one."""
    vectors = rows.flatten().to_numpy(zero_copy_only=False).reshape(count, -1).astype(np.float64)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


class _Search:
    """The best k points seen so far of each question in a block.

    Points are taken in small groups of similar ones. The largest and smallest number that a
    group has in each place give a bound no point of it exceeds, so only groups whose bound
    reaches a question's k-th best score are looked at point by point. Nothing is left out:
    for vectors that have little in common with each other, all groups are looked at.

    Mathematically equal similarities can differ in the last bits with the order of
    summation; rounding makes them equal, so they are ordered by point id as ties.
    """

    def __init__(self, vectors: np.ndarray, k: int):
        self.k = k
        self.vectors = vectors.astype(np.float32)
        # The numbers of each question that are not zero come first.
        self.widths = (vectors != 0).sum(axis=1)
        self.places = np.argsort(vectors == 0, axis=1, kind="stable")[:, :self.widths.max()].astype(np.int32)
        self.values = np.take_along_axis(vectors, self.places, axis=1)
        self.scores = np.full((len(vectors), k), -np.inf)
        self.points = np.full((len(vectors), k), None, dtype=object)

    def add(self, ids: np.ndarray, points: np.ndarray, asked: np.ndarray) -> None:
        """Compare unit vectors with the questions numbered in ``asked``."""
        # Similar points go together: those above the mean in the same of the most telling places.
        above = points > points.mean(axis=0)
        telling = np.argsort(np.abs(above.mean(axis=0) - 0.5), kind="stable")[:64]
        order = np.lexsort(np.packbits(above[:, telling], axis=1).T[::-1])
        ids, points = ids[order], points[order]
        single = points.astype(np.float32)
        starts = np.arange(0, len(points), POINTS_PER_BOUND)
        filled = single[np.minimum(np.arange(len(starts) * POINTS_PER_BOUND), len(points) - 1)]
        groups = filled.reshape(len(starts), POINTS_PER_BOUND, -1)
        most, least = groups.max(axis=1), groups.min(axis=1)
        # More than the rounding errors of single precision can add up to.
        slack = np.float32(points.shape[1] * 1e-6)
        asked = asked[np.argsort(self.widths[asked], kind="stable")]
        for at in range(0, len(asked), QUESTIONS_PER_STEP):
            part = asked[at:at + QUESTIONS_PER_STEP]
            vectors = self.vectors[part]
            reached = self.scores[part, -1].astype(np.float32)
            new = np.flatnonzero(reached == -np.inf)
            bound = np.maximum(vectors, 0) @ most.T
            if (vectors < 0).any():
                bound += np.minimum(vectors, 0) @ least.T
            question, group = np.nonzero(bound >= (reached - slack)[:, None])
            point = starts[group][:, None] + np.arange(POINTS_PER_BOUND)
            if len(new) or len(question) > bound.size * MOST_GROUPS:
                # Where bounds rule out little, one product over all points is faster.
                scores = vectors @ single.T
                if len(new) and len(points) > self.k:
                    reached[new] = np.partition(scores[new], -self.k, axis=1)[:, -self.k]
                question, point = np.nonzero(scores >= (reached - slack)[:, None])
                point = point[:, None]
                del scores
            step = max(1, PRODUCTS_PER_STEP // (point.shape[1] * self.widths[part[-1]]))
            for pair in range(0, len(question), step):
                self._score(ids, points, part[question[pair:pair + step]], point[pair:pair + step])

    def _score(self, ids: np.ndarray, points: np.ndarray, question: np.ndarray, point: np.ndarray) -> None:
        """Score each row of ``point`` for the question beside it; numbers beyond the last point count as none."""
        width = self.widths[question].max()
        cells = np.minimum(point, len(points) - 1)[:, :, None] * points.shape[1] + self.places[question, :width][:, None, :]
        scores = np.round(np.einsum("gpn,gn->gp", points.ravel().take(cells), self.values[question, :width]), SCORE_DECIMALS)
        scores[point >= len(points)] = -np.inf
        row, column = np.nonzero((scores >= self.scores[question, -1:]) & (scores > -np.inf))
        question, found, scores = question[row], ids[point[row, column]], scores[row, column]
        tied = np.flatnonzero(scores == self.scores[question, -1])
        if len(tied):
            kept = np.ones(len(scores), dtype=bool)
            kept[tied] = found[tied] < self.points[question[tied], -1]
            question, found, scores = question[kept], found[kept], scores[kept]
        if len(question):
            self._keep_best(question, found, scores)

    def _keep_best(self, question: np.ndarray, found: np.ndarray, scores: np.ndarray) -> None:
        changed = np.unique(question)
        held = self.scores[changed] > -np.inf
        question = np.concatenate([np.repeat(changed, held.sum(axis=1)), question])
        found = np.concatenate([self.points[changed][held], found])
        scores = np.concatenate([self.scores[changed][held], scores])
        order = np.lexsort((np.unique(found, return_inverse=True)[1], -scores, question))
        question = question[order]
        rank = np.arange(len(order)) - np.searchsorted(question, question)
        best = rank < self.k
        self.scores[question[best], rank[best]] = scores[order[best]]
        self.points[question[best], rank[best]] = found[order[best]]


def _top_k_in_place(block, k: int, n_match: int):
    """Each question's best points of one partition."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        questions, vectors, wanted = block.value
        best = _Search(vectors, k)
        asked = {}
        for number, values in enumerate(zip(*wanted) if n_match else [()] * len(questions)):
            asked.setdefault(values, []).append(number)
        asked = {values: np.array(numbers) for values, numbers in asked.items()}
        for batch in batches:
            for points in (batch.slice(at, POINTS_PER_STEP) for at in range(0, batch.num_rows, POINTS_PER_STEP)):
                ids = points.column("point_id").to_numpy(zero_copy_only=False)
                stored = _unit(points.column("vector"), points.num_rows)
                having = {}
                for number, values in enumerate(zip(*(points.column(f"m{i}").to_pylist() for i in range(n_match)))):
                    having.setdefault(values, []).append(number)
                for values, numbers in (having if n_match else {(): slice(None)}).items():
                    if values in asked:
                        best.add(ids[numbers], stored[numbers], asked[values])
        question, rank = np.nonzero(best.scores > -np.inf)
        yield pa.RecordBatch.from_arrays(
            [pa.array(questions[question]), pa.array(best.points[question, rank], pa.string()), pa.array(best.scores[question, rank])],
            ["question_id", "point_id", "score"],
        )

    return search


def _question_blocks(stored: DataFrame, n_match: int, size: int) -> Iterator[tuple[int, tuple]]:
    """Vector length and content of each block: ids, unit vectors and the values to match."""
    for length, n in sorted(tuple(r) for r in stored.groupBy(F.size("vector")).count().collect()):
        parts = math.ceil(n / size)
        for part in range(parts):
            rows = stored.filter((F.size("vector") == length) & (F.pmod(F.xxhash64("question_id"), F.lit(parts)) == part)).toArrow()
            if len(rows):
                vectors = _unit(rows["vector"].combine_chunks(), len(rows))
                yield length, (rows["question_id"].to_numpy(), vectors, [rows[f"m{i}"].to_pylist() for i in range(n_match)])


def cosine_top_k(
    questions: DataFrame,
    points: DataFrame,
    k: int,
    match: list[tuple[str, str]] | None = None,
    questions_per_block: int = QUESTIONS_PER_BLOCK,
) -> DataFrame:
    """Top k points per question by cosine similarity, exact.

    ``questions`` has ``question_id`` and ``vector``; ``points`` has
    ``point_id`` and ``vector``. Only points with a usable vector of the
    question's length are candidates, and a question whose own vector is null or
    all zero gets no hits. ``match`` pairs (question column, point
    column) that must be equal, such as a source-table filter; null equals nothing. Ties go to
    the smaller point id; scores are rounded to ``SCORE_DECIMALS`` decimals so that
    equal similarities tie regardless of summation order. Questions with the same vector and
    values are searched once. The driver holds one block of questions at a time; each block's
    hits are written before the next is sent. Returns question_id, hit_rank, point_id, score.
    """
    spark = questions.sparkSession
    ship_package(spark)
    match = match or []
    wanted = [f"m{i}" for i in range(len(match))]
    asked = questions.filter(usable_vector(F.col("vector"))).select(
        "question_id", "vector", *[F.col(q).alias(m) for m, (q, _) in zip(wanted, match)]
    )
    for column in wanted:
        asked = asked.filter(F.col(column).isNotNull())
    stored = points.filter(usable_vector(F.col("vector"))).select(
        "point_id", "vector", *[F.col(p).alias(m) for m, (_, p) in zip(wanted, match)]
    )
    root = new_workspace(spark, "search")
    write_table(asked, f"{root}/questions")
    asked = read_table(spark, f"{root}/questions")
    write_table(asked.groupBy("vector", *wanted).agg(F.min("question_id").alias("question_id")), f"{root}/different")
    different = read_table(spark, f"{root}/different")
    write_table(spark.createDataFrame([], HIT_TYPE), f"{root}/hits")
    for length, content in _question_blocks(different, len(match), questions_per_block):
        block = spark.sparkContext.broadcast(content)
        same_length = stored.filter(F.size("vector") == length)
        write_table(same_length.mapInArrow(_top_k_in_place(block, k, len(match)), HIT_TYPE), f"{root}/hits", mode="append")
        block.unpersist()
    w = Window.partitionBy("question_id").orderBy(F.col("score").desc(), F.col("point_id").asc())
    best = (
        read_table(spark, f"{root}/hits").withColumn("hit_rank", F.row_number().over(w).cast("int"))
        .filter(F.col("hit_rank") <= k)
    )
    same = different.withColumnRenamed("question_id", "_searched")
    return (
        asked.join(same, ["vector", *wanted]).select("question_id", "_searched")
        .join(best.withColumnRenamed("question_id", "_searched"), "_searched")
        .select("question_id", "hit_rank", "point_id", "score")
    )


def hits_with_payload(hits: DataFrame, index: DataFrame) -> DataFrame:
    """Hits with the point's text, doc type, source table and key columns.

    Points that no hit names are left out first, so that few hits need no shuffle of the index.
    """
    payload = index.select("point_id", "text", "doc_type", "source_table",
                           "website_name", "domain", "check_date", "check_hour", "website_key")
    found = payload.join(hits.select("point_id").distinct(), "point_id", "left_semi")
    return hits.join(found, "point_id", "left").select(
        "question_id", "hit_rank", "point_id", "score", "text", "doc_type", "source_table",
        "website_name", "domain", "check_date", "check_hour", "website_key",
    )


def _subsets(cols: list[str]) -> list[list[str]]:
    out = []
    for mask in range(1, 1 << len(cols)):
        out.append([c for i, c in enumerate(cols) if mask >> i & 1])
    return out


def _signature(values: dict[str, Column], cols: list[str]) -> Column:
    return F.concat_ws("\u0001", *[F.concat(F.lit(c + "="), values[c]) for c in cols])


def mart_lookup_rows(marts: dict[str, DataFrame], wanted: DataFrame) -> DataFrame:
    """The mart rows under each combination of their key columns that is in ``wanted``.

    A hit matches a row when the hit's non-NULL keys equal the row's; listing
    the row under each subset of its keys turns that rule into an equi-join
    on (source_table, signature). A mart has at most three key columns, so a
    row appears at most seven times; marts without keys never match. Only rows
    that are wanted are printed and go on.
    """
    parts = []
    for name, mart in marts.items():
        present = [k for k in documents.KEY_COLUMNS if k in mart.columns]
        if not present:
            continue
        keys = {c: serialize.value_text(F.col(c), mart.schema[c].dataType) for c in present}
        sigs = F.array(*[_signature(keys, s) for s in _subsets(present)])
        asked = wanted.filter(F.col("source_table") == name).select("_sig")
        listed = mart.select("*", F.explode(sigs).alias("_sig")).join(asked, "_sig", "left_semi")
        parts.append(
            listed.select(F.lit(name).alias("source_table"), "_sig", documents.row_text(mart).alias("row_text"))
        )
    return reduce(DataFrame.unionByName, parts)


def hit_signature() -> Column:
    """The hit's non-NULL keys in the same order as ``mart_lookup_rows``."""
    parts = [
        F.when(F.col(k).isNotNull(), F.concat(F.lit(k + "="), F.col(k))) for k in documents.KEY_COLUMNS
    ]
    sig = F.concat_ws("\u0001", *parts)
    return F.when(sig == "", F.lit(None)).otherwise(sig)


def lookup_exact_rows(hits: DataFrame, marts: dict[str, DataFrame]) -> DataFrame:
    """For each hit, the current mart row whose keys equal the hit's keys.

    Hits without a source table or without any key match nothing. When
    several rows match, the smallest row text is taken.
    """
    keyed = hits.withColumn("_sig", hit_signature())
    rows = mart_lookup_rows(marts, keyed.select("source_table", "_sig").distinct())
    best = rows.groupBy("source_table", "_sig").agg(F.min("row_text").alias("row_text"))
    found = keyed.join(best, ["source_table", "_sig"], "left")
    return found.select(
        "question_id",
        "hit_rank",
        "point_id",
        F.col("row_text").isNotNull().alias("found"),
        "row_text",
    )


#: Words of a question that can name a site: letters with their marks, digits, hyphens and underscores.
SITE_WORD = r"[\p{L}\p{M}\p{Nd}_-]+"


def retrieval_quality(questions: DataFrame, hits: DataFrame, sites: DataFrame) -> DataFrame:
    """For each question that names sites, how many of its hits are about them, and the first one's rank.

    A question names a site if one of its lower-cased words is the site's name. Words meet
    names in an equality join, so the work does not grow with questions times sites.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("question"), F.lit(SITE_WORD), F.lit(0)))
    named = questions.select("question_id", F.explode(words).alias("website_name")).join(
        sites.select("website_name").distinct(), "website_name"
    )
    matching = hits.join(named, ["question_id", "website_name"]).groupBy("question_id").agg(
        F.count(F.lit(1)).cast("int").alias("n"), F.min("hit_rank").cast("int").alias("first_match_rank")
    )
    return (
        named.groupBy("question_id").agg(F.array_sort(F.collect_set("website_name")).alias("named_sites"))
        .join(matching, "question_id", "left")
        .select("question_id", "named_sites", F.coalesce("n", F.lit(0)).alias("matching_hits"), "first_match_rank")
    )


NO_DATA_MESSAGE = "No matching monitoring data was found."
BLOCK_SEPARATOR = "\n\n---\n\n"
CONTEXT_HITS = 5


@F.pandas_udf(T.StringType())
def score_label(scores: pd.Series) -> pd.Series:
    """Score rounded to 3 decimals from its exact binary value, halves away from zero."""
    step = Decimal("0.001")
    return scores.map(
        lambda s: None if s is None or s != s
        else str(Decimal(float(s)).quantize(step, rounding=ROUND_HALF_UP))
    )


def assemble_context(questions: DataFrame, hits: DataFrame, looked_up: DataFrame,
                     max_hits: int = CONTEXT_HITS) -> DataFrame:
    """One context per question: its best hits as text blocks in rank order."""
    ship_package(questions.sparkSession)
    h = hits.filter(F.col("hit_rank") <= max_hits).join(
        looked_up.select("question_id", "hit_rank", "found", "row_text"), ["question_id", "hit_rank"], "left"
    )
    header = F.concat(
        F.lit("[score="), score_label(F.col("score")), F.lit("] "),
        F.coalesce(F.col("source_table"), F.lit("")), F.lit(" ("), F.coalesce(F.col("doc_type"), F.lit("")),
        F.lit(")"),
    )
    body = (
        F.when(F.col("found"), F.concat(F.lit("Current row:\n"), F.col("row_text")))
        .when(F.col("doc_type") == "row", F.concat(F.lit("Indexed text:\n"), F.coalesce("text", F.lit(""))))
        .otherwise(F.coalesce(F.col("text"), F.lit("")))
    )
    blocks = h.select("question_id", "hit_rank", F.concat(header, F.lit("\n"), body).alias("block"))
    per_q = blocks.groupBy("question_id").agg(
        F.array_sort(F.collect_list(F.struct("hit_rank", "block"))).alias("_b")
    )
    ctx = questions.select("question_id").join(per_q, "question_id", "left")
    n = F.coalesce(F.size("_b"), F.lit(0))
    return ctx.select(
        "question_id",
        F.when(n > 0, F.array_join(F.transform("_b", lambda b: b["block"]), BLOCK_SEPARATOR))
        .otherwise(F.lit(NO_DATA_MESSAGE))
        .alias("context"),
        F.when(n > 0, n).otherwise(F.lit(0)).cast("int").alias("n_hits"),
    )


SYSTEM_MESSAGE = "You answer questions about website monitoring using only the supplied context."
CHAT_ROLES = ("user", "assistant")


def build_prompts(questions: DataFrame, contexts: DataFrame, turns: DataFrame) -> DataFrame:
    """Chat messages per question: system message, earlier turns, then the
    question with its context; the context doubles as fallback answer.

    ``questions`` carries the trimmed text in ``question``. Earlier turns are
    those of the question's conversation sent before it was asked, with role
    exactly user or assistant and non-NULL text, in turn order, identical
    repeats once. Questions and turns are merged into one event stream per
    conversation, and each question collects the turns before it with a
    running window, so no question-by-turn pairs are formed.
    """
    clean = (
        turns.filter(F.col("role").isin(*CHAT_ROLES) & F.col("text").isNotNull())
        .select("conv_id", "turn", "role", "text", "sent_at")
        .distinct()
    )
    events = clean.select(
        "conv_id",
        F.col("sent_at").alias("_ts"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast("long").alias("question_id"),
        F.struct("turn", "sent_at", "role", "text").alias("_turn"),
    ).unionByName(
        questions.filter(F.col("conv_id").isNotNull()).select(
            "conv_id",
            F.col("asked_at").alias("_ts"),
            F.lit(0).alias("_kind"),
            "question_id",
            F.lit(None).cast("struct<turn:int,sent_at:timestamp,role:string,text:string>").alias("_turn"),
        )
    )
    w = Window.partitionBy("conv_id").orderBy("_ts", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    history = (
        events.withColumn("_hist", F.collect_list("_turn").over(w))
        .filter(F.col("_kind") == 0)
        .select("question_id", F.array_sort("_hist").alias("_hist"))
    )
    msg_type = "struct<role:string,content:string>"
    base = questions.join(contexts.select("question_id", "context"), "question_id", "left").join(
        history, "question_id", "left"
    )
    system = F.array(F.struct(F.lit("system").alias("role"), F.lit(SYSTEM_MESSAGE).alias("content")))
    earlier = F.transform(
        F.coalesce(F.col("_hist"), F.array().cast("array<struct<turn:int,sent_at:timestamp,role:string,text:string>>")),
        lambda t: F.struct(t["role"].alias("role"), t["text"].alias("content")),
    )
    last = F.array(
        F.struct(
            F.lit("user").alias("role"),
            F.concat(F.lit("Question: "), F.col("question"), F.lit("\n\nContext:\n"), F.col("context"))
            .alias("content"),
        )
    )
    return base.select(
        "question_id",
        F.concat(system, earlier, last).cast(f"array<{msg_type}>").alias("messages"),
        F.col("context").alias("fallback_answer"),
    )
