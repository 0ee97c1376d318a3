"""Grouping spelling variants: words that one letter more, less or other turns into another.

One changed letter leaves one half of a word as it is. Words are therefore dealt to
tasks by their halves, and a task puts its words, parted by delimiters, into an FM-index:
the suffixes of the delimited text in order, where all words that begin alike are one
interval of ranks. A search follows the half that must match letter by letter and goes on
across the other half with one error allowed, each step narrowing the interval. Words
read backwards are indexed as well, so the same search covers errors in the first half.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm.ragged import offsets_of, take_rows
from sitepulse.llm.stored import store

#: Letters of a word: Latin with the accents of Western Europe.
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
#: Shortest word, and fewest occurrences, that take part.
SHORTEST, FEWEST = 7, 2
#: A form is a near word at least this many times as frequent.
MARGIN = 10
#: One in so many (document, word) pairs loses a letter, as a source of known misspellings.
MISSPELLED = 31
#: Distinct words a counting task holds before it hands them on.
COUNTED_WORDS = 200_000
#: Words indexed together, and searched for at once.
BLOCK, SEARCHED = 40_000, 10_000


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of a partition with their counts; a word may come more than once."""

    def counted(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"]
        )

    counts: Counter = Counter()
    for batch in batches:
        for key, text in zip(batch.column("key").to_pylist(), batch.column("text")):
            if text.as_buffer() is None:
                continue
            # In UTF-8, lower-casing bytes changes A-Z alone.
            lower = text.as_buffer().to_pybytes().lower().decode()
            for word, n in Counter(LETTERS.findall(lower)).items():
                draw = zlib.crc32(f"{key}:{word}".encode())
                if draw % MISSPELLED == 0:
                    place = draw % len(word)
                    word = word[:place] + word[place + 1 :]
                if len(word) >= SHORTEST:
                    counts[word] += n
            if len(counts) > COUNTED_WORDS:
                yield counted(counts)
                counts.clear()
    yield counted(counts)


def count_words(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Words of all texts with their number of occurrences, ``(word, n)``."""
    rows = docs.select(F.coalesce(F.col(id_column).cast("string"), F.lit("")).alias("key"), F.col(text_column).alias("text"))
    return rows.mapInArrow(_count_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class WordIndex:
    """FM-index of distinct words, searched from their first letter on."""

    def __init__(self, words: list[bytes]):
        # Read backwards, the text in front of a suffix is what follows in the word.
        self.text = np.frombuffer((b"\0" + b"\0".join(words))[::-1], dtype=np.uint8)
        self.words = len(words)
        suffixes = self._suffix_order()
        before = self.text[suffixes - 1]
        self.before, self.size = before, len(before)
        #: Ranks grouped by the letter before them; a place in here is the next rank.
        self.steps = np.sort(before.astype(np.int64) * self.size + np.arange(self.size))
        self.whole = np.flatnonzero(before == 0)
        begins = np.concatenate(([0], np.flatnonzero(self.text == 0)[:-1] + 1))
        self.word_at = self.words - 1 - np.searchsorted(begins, suffixes[self.whole])

    def _suffix_order(self) -> np.ndarray:
        """Suffixes in order, by doubling the compared length; no two delimiters are equal."""
        ends = self.text == 0
        rank = np.where(ends, np.cumsum(ends) - 1, self.words + self.text.astype(np.int64))
        size, width = len(rank), 1
        while True:
            follows = np.zeros(size, dtype=np.int64)
            follows[:-width] = rank[width:] + 1
            keys = rank * (size + self.words + 257) + follows
            order = np.argsort(keys)
            new = np.diff(keys[order], prepend=-1) != 0
            rank = np.empty(size, dtype=np.int64)
            rank[order] = np.cumsum(new) - 1
            if new.all() or width * 2 >= size:
                return order
            width *= 2

    def extend(self, letters: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of what is matched so far followed by one more letter."""
        letters = letters.astype(np.int64) * self.size
        return np.searchsorted(self.steps, letters + low), np.searchsorted(self.steps, letters + high)

    def branches(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        """All ways to go on from each interval: its number, the letter and the new interval.

        The intervals have matched equally many letters, so they are equal or apart.
        """
        starts, first, place = np.unique(low, return_index=True, return_inverse=True)
        sizes = high[first] - starts
        offsets = offsets_of(sizes)
        ranks = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
        pairs = np.unique(np.repeat(np.arange(len(starts)), sizes) * 256 + self.before[ranks])
        pairs = pairs[pairs % 256 != 0]
        node, letter = pairs // 256, pairs % 256
        new_low, new_high = self.extend(letter, starts[node], high[first][node])
        chosen, out = take_rows(np.arange(len(pairs)), np.searchsorted(node, np.arange(len(starts) + 1)), place)
        return np.repeat(np.arange(len(low)), np.diff(out)), letter[chosen], new_low[chosen], new_high[chosen]

    def near(self, words: list[bytes], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (number of a searched word, number of an indexed one) that one error turns into each other.

        The first ``exact`` letters of each searched word have to match.
        """
        text = np.frombuffer(b"\0".join(words) + b"\0", dtype=np.uint8)
        begins = offsets_of(np.array([len(w) + 1 for w in words]))
        # Matches without an error so far, and with one: searched word, interval.
        clean = (np.arange(len(words)), np.zeros(len(words), dtype=np.int64), np.full(len(words), self.words))
        wrong = tuple(np.zeros(0, dtype=np.int64) for _ in range(3))
        found, step = [], 0
        while len(clean[0]) or len(wrong[0]):
            following = []
            letter = text[begins[clean[0]] + step]
            open_ = exact[clean[0]] <= step
            if open_.any():
                word, low, high = (column[open_] for column in clean)
                wanted = letter[open_]
                source, other, new_low, new_high = self.branches(low, high)
                error = other != wanted[source]
                source, new = source[error], (word[source[error]], new_low[error], new_high[error])
                wrong = tuple(np.concatenate(columns) for columns in zip(wrong, new))
                ended = wanted == 0
                following.append(tuple(column[~ended[source]] for column in new))
                following.append((word[~ended], low[~ended], high[~ended]))
            at = text[begins[wrong[0]] + step]
            ended = at == 0
            word, low, high = (column[ended] for column in wrong)
            place = np.searchsorted(self.whole, low)
            hit = np.append(self.whole, self.size)[place] < high
            found.append((word[hit], self.word_at[place[hit]]))
            following.append(self._matched(tuple(column[~ended] for column in wrong), at[~ended]))
            clean = self._matched(tuple(column[letter != 0] for column in clean), letter[letter != 0])
            wrong = tuple(np.concatenate(columns) for columns in zip(*following))
            step += 1
        return tuple(np.concatenate(columns) for columns in zip(*found))

    def _matched(self, states: tuple, letters: np.ndarray) -> tuple:
        low, high = self.extend(letters, states[1], states[2])
        some = low < high
        return states[0][some], low[some], high[some]


PAIR_TYPE = "word string, near string, near_n long"


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of near words, from rows sorted by side and half; each half is indexed whole."""

    def pairs(table: pa.Table) -> Iterator[pa.RecordBatch]:
        for side in (False, True):
            rows = table.filter(pc.equal(table.column("backwards"), side))
            held = rows.filter(rows.column("indexed"))
            words = dict(zip(held.column("reading").to_pylist(), held.column("n").to_pylist()))
            asked = rows.filter(rows.column("asks"))
            if not words or not len(asked):
                continue
            names = list(words)
            index, counts = WordIndex([w.encode("latin-1") for w in names]), np.array(list(words.values()))
            turned = -1 if side else 1
            names = pa.array([w[::turned] for w in names], pa.string())
            for start in range(0, len(asked), SEARCHED):
                part = asked.slice(start, SEARCHED)
                readings = part.column("reading").to_pylist()
                word, near = index.near([w.encode("latin-1") for w in readings], part.column("exact").to_numpy())
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([w[::turned] for w in readings], pa.string()).take(pa.array(word)),
                        names.take(pa.array(near)), pa.array(counts[near]),
                    ],
                    ["word", "near", "near_n"],
                )

    held: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        if len(held) >= BLOCK:
            last = held.slice(len(held) - 1)
            same = pc.and_(*(pc.equal(held.column(c), last.column(c)[0]) for c in ("group", "backwards")))
            whole = pc.index(same, True).as_py()
            if whole:
                yield from pairs(held.slice(0, whole))
                held = held.slice(whole)
    if held is not None and len(held):
        yield from pairs(held)


def near_pairs(vocabulary: DataFrame, workspace: str, block: int = BLOCK) -> DataFrame:
    """Every pair of words one inserted, deleted or replaced letter apart, in both directions.

    ``vocabulary`` holds distinct words with their count, ``(word, n)``. A word is
    indexed under the halves that words of its length, one letter less and one more must
    share with it, and searched under its own. A half with more than ``block`` words is
    split into groups, and words are searched in each of them.
    """
    length = F.length("word")
    readings = F.array(
        F.struct(F.lit(False).alias("backwards"), F.col("word").alias("reading"), F.lit(0).alias("more")),
        F.struct(F.lit(True).alias("backwards"), F.reverse("word").alias("reading"), F.lit(1).alias("more")),
    )
    # The shorter half comes first; read backwards, the longer one.
    own = F.floor((F.col("length") + F.col("more")) / 2).cast("int")
    sizes = F.array_distinct(F.array(*[F.floor((F.col("length") + F.col("more") + d) / 2).cast("int") for d in (-1, 0, 1)]))
    rows = (
        vocabulary.select("word", "n", length.alias("length"), F.explode(readings).alias("r"))
        .select("n", "length", "r.*").withColumn("own", own).withColumn("exact", F.explode(sizes))
        .select("backwards", "reading", "n", "exact", (F.col("exact") == F.col("own")).alias("asks"))
        .withColumn("half", F.substring("reading", F.lit(1), F.col("exact")))
    )
    rows = store(rows, f"{workspace}/halves")
    large = rows.groupBy("backwards", "half").agg(F.count("*").alias("rows")).filter(F.col("rows") > block)
    groups = F.coalesce(F.ceil(F.col("rows") / block), F.lit(1)).cast("int")
    dealt = (
        rows.join(large, ["backwards", "half"], "left").withColumn("groups", groups)
        .withColumn("own_group", F.pmod(F.xxhash64("reading"), F.col("groups")))
        .withColumn("number", F.explode(F.when(F.col("asks"), F.sequence(F.lit(0), F.col("groups") - 1))
                                        .otherwise(F.array(F.col("own_group").cast("int")))))
        .select("backwards", F.concat_ws(" ", "half", "number").alias("group"), "reading", "n", "exact", "asks",
                (F.col("number") == F.col("own_group")).alias("indexed"))
    )
    return (
        dealt.repartition("backwards", "group").sortWithinPartitions("backwards", "group")
        .mapInArrow(_near_words, PAIR_TYPE).distinct()
    )


def with_roots(forms: DataFrame, workspace: str) -> DataFrame:
    """Last word of the chain of forms that begins at each word: ``(word, root)``.

    ``forms`` has a row ``(word, form)`` for each word with a form. A form is more
    frequent than its word, so chains end. Each step doubles the part of the chain that is
    known, and is written below ``workspace``.
    """
    known, step = store(forms.select("word", F.col("form").alias("root")), f"{workspace}/roots-0"), 0
    while True:
        step += 1
        onward = known.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = store(
            known.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"),
                                                      F.col("further").isNotNull().alias("moved")),
            f"{workspace}/roots-{step}",
        )
        if longer.filter("moved").isEmpty():
            return longer.drop("moved")
        known = longer.drop("moved")


def spelling_variants(spark: SparkSession, docs: DataFrame, workspace: str) -> DataFrame:
    """Every frequent word with its near words, the form it is a variant of and that form's root.

    One row per word of at least ``SHORTEST`` letters that occurs ``FEWEST`` times or more:
    ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``. The form is the most
    frequent near word, the first of equal ones, if it is ``MARGIN`` times as frequent;
    else it and ``form_n`` are null, and the word is its own root. Null and empty texts hold no
    words, repeated rows count again, a null id counts as empty, and other input columns
    are ignored.
    """
    vocabulary = store(count_words(docs).filter(F.col("n") >= FEWEST), f"{workspace}/vocabulary")
    found = near_pairs(vocabulary, workspace).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best")
    )
    frequent = -F.col("best.n") >= MARGIN * F.col("n")
    judged = store(
        vocabulary.join(found, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, F.col("best.near")).alias("form"),
            F.when(frequent, -F.col("best.n")).alias("form_n"),
        ),
        f"{workspace}/judged",
    )
    roots = with_roots(judged.filter("form is not null").select("word", "form"), workspace)
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
