"""Deciding by its address whether a page may be used.

A short list of rules on hosts and paths decides first. Addresses that no rule
covers are looked up in a block list of canonical addresses, which may be much
longer than fits in memory: a blocked Bloom filter of it, of bounded size, is sent
to all tasks and passes on only possible hits, and an exact hash join with the
list removes its false positives. Nearly all pages are thus judged without a
shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"

#: The filter is made of blocks of 8 words of 64 bits. An address sets one bit
#: in each of 4 words of its block.
WORDS, PROBES = 8, 4
#: Addresses per block for which the filter is sized, and the most blocks (64 MB).
#: A longer list fills the blocks further and only sends more pages to the join.
PER_BLOCK, MAX_BLOCKS = 32, 1 << 20


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains, on paths that begin like the rule's."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


#: Sites chosen by hand. The longest fitting rule wins.
STANDARD_RULES = (
    Rule("com", "/", ALLOW),
    Rule("example.com", "/en/", BLOCK),
    Rule("www.example.com", "/en/", ALLOW),
    Rule("net", "/es/", BLOCK),
    Rule("net", "/fr/", BLOCK),
)

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def canonical(url: Column) -> Column:
    """One spelling for the ways a page is linked: no scheme, query, fragment, ``.html`` or final slash."""
    return F.concat(host_of(url), F.regexp_replace(path_of(url), r"(\.html?|/+)$", ""))


def fitting_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits, as ``struct<rule, verdict>``; null if none does."""
    choices = [
        F.when(
            ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path),
            F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: (-len(rule.text), -len(rule.host), rule.text))
    ]
    return F.coalesce(*choices) if choices else F.lit(None).cast("struct<rule:string,verdict:string>")


def _cells(keys: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """For each address hash, the filter words it uses, all in one block, and its bit in each."""
    keys = keys.view(np.uint64)[:, None]
    parts = keys >> np.arange(0, 9 * PROBES, 9, dtype=np.uint64)
    block = (keys >> np.uint64(9 * PROBES)) % np.uint64(blocks)
    return block * np.uint64(WORDS) + parts % np.uint64(WORDS), np.uint64(1) << (parts >> np.uint64(3)) % np.uint64(64)


def build_filter(listed: DataFrame) -> np.ndarray:
    """Blocked Bloom filter of the hashes in column ``key``.

    Spark combines the words of all partitions; the driver gets at most 64 MB.
    """
    blocks = min(MAX_BLOCKS, 1 << (listed.count() // PER_BLOCK).bit_length())

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, bits = _cells(batch.column("key").to_numpy(), blocks)
            used, place = np.unique(cells, return_inverse=True)
            words = np.zeros(len(used), dtype=np.uint64)
            np.bitwise_or.at(words, place.ravel(), bits.ravel())
            yield pa.RecordBatch.from_arrays(
                [pa.array(used.astype(np.int64)), pa.array(words.view(np.int64))], ["cell", "bits"]
            )

    rows = listed.mapInArrow(fill, "cell long, bits long").groupBy("cell").agg(F.bit_or("bits").alias("bits")).toPandas()
    words = np.zeros(blocks * WORDS, dtype=np.int64)
    words[rows["cell"].to_numpy(dtype=np.int64)] = rows["bits"]
    return words.view(np.uint64)


def may_be_listed(spark: SparkSession, key: Column, words: np.ndarray) -> Column:
    """Whether the filter holds an address hash: never false for a listed address."""
    shared = spark.sparkContext.broadcast(words)

    @F.arrow_udf("boolean")
    def probe(keys: pa.Array) -> pa.Array:
        cells, bits = _cells(keys.to_numpy(zero_copy_only=False), len(shared.value) // WORDS)
        return pa.array((shared.value[cells] & bits == bits).all(axis=1))

    return probe(key)


def judge_pages(
    spark: SparkSession, pages: DataFrame, listed: DataFrame, rules: tuple[Rule, ...] = STANDARD_RULES,
    id_column: str = "page_id", url_column: str = "url",
) -> DataFrame:
    """Verdict on every page: the longest fitting rule's, else ``block`` if its address is listed.

    One row per input row, repeats included: ``page_id``, ``host``, ``path``,
    ``rule`` (null if none fits) and ``verdict``. ``listed`` holds addresses in
    its column ``url``, in any spelling; nulls in it and repeats change nothing. A
    null address, or one without ``://``, has an empty host and path and is allowed.
    """
    url = F.col("url")
    entries = (
        listed.filter(F.col("url").contains("://")).select(canonical(url).alias("address")).distinct()
        .withColumn("key", F.xxhash64("address"))
    )
    words = build_filter(entries.select("key"))
    host, path = F.col("host"), F.col("path")
    read = pages.select(F.col(id_column).alias("page_id"), F.col(url_column).alias("url")).select(
        "page_id", host_of(url).alias("host"), path_of(url).alias("path"), canonical(url).alias("address")
    ).withColumn("fit", fitting_rule(host, path, rules))
    columns = ("page_id", "host", "path", F.col("fit.rule").alias("rule"))
    ruled = read.filter("fit is not null").select(*columns, F.col("fit.verdict").alias("verdict"))
    open_ = read.filter("fit is null").withColumn("hit", may_be_listed(spark, F.xxhash64("address"), words))
    missed = open_.filter("not hit").select(*columns, F.lit(ALLOW).alias("verdict"))
    known = entries.select("address", F.lit(BLOCK).alias("found"))
    hits = open_.filter("hit").join(known, "address", "left").select(
        *columns, F.coalesce("found", F.lit(ALLOW)).alias("verdict")
    )
    return ruled.unionByName(missed).unionByName(hits)
