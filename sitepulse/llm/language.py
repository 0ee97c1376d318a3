"""Language of documents, with the spans of mixed-language text.

A model holds how often each language uses each run of three bytes, counted by
Spark over all labelled training documents. A text is read as words: the word's
script narrows the candidate languages, the byte runs give it a score in each of
them, and a Viterbi pass over the words charges a penalty for every switch of
language. What comes out are spans of one language each; the language with most
letters is the document's.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitepulse.llm.ragged import offsets_of, release_memory, similar_slices, text_slices

#: Byte runs are hashed to this many buckets.
BUCKETS = 1 << 16
#: Log-likelihood a switch of language costs: a few clear words outweigh it.
SWITCH_PENALTY = 20.0
#: A language is a candidate for a script that writes this share of its words.
SCRIPT_SHARE = 0.005
#: Log-likelihood a word loses in a language that is no candidate for its script.
OTHER_SCRIPT = 50.0
UNKNOWN = "und"
SLICE_BYTES = 1 << 20

#: First byte of a script's characters in UTF-8; ASCII and bytes below 0xCE are Latin.
SCRIPTS = {
    "latin": 0x00, "greek": 0xCE, "cyrillic": 0xD0, "armenian_hebrew": 0xD4, "arabic": 0xD8,
    "indic_and_other": 0xE0, "kana": 0xE3, "han": 0xE4, "hangul": 0xEA, "rare": 0xEE,
}


def _script_of_byte() -> np.ndarray:
    table = np.zeros(256, dtype=np.uint8)
    for number, first in enumerate(SCRIPTS.values()):
        table[max(first, 0xC0) :] = number
    table[:0xC0] = 0
    # Bytes E2 lead punctuation and symbols shared by all scripts.
    table[0xE2] = 0
    return table


def _letter_bytes() -> np.ndarray:
    """Every byte as itself, but what is no letter in ASCII as a blank."""
    table = np.arange(256, dtype=np.uint8)
    letters = np.zeros(256, dtype=bool)
    letters[ord("a") : ord("z") + 1] = True
    letters[0x80:] = True
    table[~letters] = ord(" ")
    return table


SCRIPT_OF_BYTE, LETTER_BYTES = _script_of_byte(), _letter_bytes()


@dataclass
class Words:
    """Words of several texts: where each text's words begin, and each word's bytes."""

    text_offsets: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    scripts: np.ndarray
    codes: np.ndarray


def read_words(texts: pa.Array) -> Words:
    """Split texts at everything that is no letter; hash each run of three bytes."""
    lower = pc.utf8_lower(texts)
    spaced = pc.binary_join_element_wise(" ", lower, " ", "")
    ends = np.cumsum(pc.binary_length(spaced).to_numpy(zero_copy_only=False).astype(np.int64))
    raw = "".join(spaced.to_pylist()).encode() + b"  "
    data = LETTER_BYTES[np.frombuffer(raw, dtype=np.uint8)]
    inside = data != ord(" ")
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, stops = edges[::2], edges[1::2]
    wide = data.astype(np.uint32)
    codes = (wide[:-2] << 16) + (wide[1:-1] << 8) + wide[2:]
    codes = ((codes * np.uint32(2654435761)) >> np.uint32(16)).astype(np.uint16)
    scripts = np.maximum.reduceat(SCRIPT_OF_BYTE[data], starts) if len(starts) else starts
    return Words(np.searchsorted(starts, np.concatenate(([0], ends))), starts, stops - starts, scripts, codes)


@dataclass
class Model:
    """Log-likelihoods by byte run, language priors and the scripts of each language."""

    languages: list[str]
    runs: np.ndarray
    candidates: np.ndarray
    priors: np.ndarray

    def word_scores(self, words: Words) -> np.ndarray:
        """One row per word: its log-likelihood in every language."""
        scores = np.zeros((len(words.starts), len(self.languages)))
        if len(words.starts):
            for k, table in enumerate(self.runs):
                # A word's runs start at the blank before it and end with the blank after it.
                scores[:, k] = np.add.reduceat(table[words.codes], words.starts - 1)
        scores[~self.candidates[words.scripts]] -= OTHER_SCRIPT
        return scores


def viterbi(scores: np.ndarray, offsets: np.ndarray, priors: np.ndarray, penalty: float) -> np.ndarray:
    """Best language of each word, for many texts at once.

    Texts are handled side by side, longest first, one word of each per step.
    Equal scores go to the language that is kept, then to the first language.
    """
    lengths = offsets[1:] - offsets[:-1]
    order = np.argsort(-lengths, kind="stable")
    begin, sizes = offsets[:-1][order], lengths[order]
    steps = int(sizes[0]) if len(sizes) else 0
    active = np.searchsorted(-sizes, -np.arange(steps), side="left")
    own = np.arange(scores.shape[1], dtype=np.int16)
    came_from = np.empty(scores.shape, dtype=np.int16)
    final = np.zeros(len(order), dtype=np.int64)
    state = np.tile(priors, (len(order), 1))
    for step, n in enumerate(active):
        rows = begin[:n] + step
        state = state[:n]
        best = state.argmax(axis=1)
        switched = state[np.arange(n), best][:, None] - penalty
        stay = state >= switched
        came_from[rows] = np.where(stay, own, best[:, None])
        state = np.where(stay, state, switched) + scores[rows]
        ended = int(np.searchsorted(-sizes[:n], -(step + 1), side="left"))
        final[ended:n] = state[ended:].argmax(axis=1)
        state -= state.max(axis=1, keepdims=True)
    labels = np.empty(len(scores), dtype=np.int16)
    for step in range(steps - 1, -1, -1):
        n = active[step]
        rows = begin[:n] + step
        labels[rows] = final[:n]
        final[:n] = came_from[rows, final[:n]]
    return labels


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs and scripts per language in one partition; scripts follow the buckets."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        languages = batch.column("lang")
        for language in pc.unique(languages).to_pylist():
            total = counts.setdefault(language, np.zeros(BUCKETS + len(SCRIPTS) + 1, dtype=np.int64))
            for texts in text_slices(batch.column("text").filter(pc.equal(languages, language)), SLICE_BYTES):
                words = read_words(texts)
                total[:BUCKETS] += np.bincount(words.codes, minlength=BUCKETS)
                total[BUCKETS:-1] += np.bincount(words.scripts.astype(np.int64), minlength=len(SCRIPTS))
                total[-1] += len(texts)
    for language, total in counts.items():
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array([language] * len(used), pa.string()), pa.array(used.astype(np.int32)), pa.array(total[used])],
            ["lang", "bucket", "n"],
        )
    release_memory()


def train(labelled: DataFrame, text_column: str = "text", language_column: str = "lang") -> Model:
    """Learn a model from every row that has a text and a language.

    The driver receives at most one number per language and bucket.
    """
    rows = labelled.select(F.col(text_column).alias("text"), F.col(language_column).alias("lang")).dropna()
    counted = (
        rows.mapInArrow(_count_runs, "lang string, bucket int, n long")
        .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    )
    languages = sorted(counted["lang"].unique())
    table = np.zeros((len(languages), BUCKETS + len(SCRIPTS) + 1))
    table[np.searchsorted(languages, counted["lang"]), counted["bucket"]] = counted["n"]
    runs, scripts, texts = table[:, :BUCKETS] + 0.5, table[:, BUCKETS:-1], table[:, -1]
    return Model(
        languages,
        np.log(runs / runs.sum(axis=1, keepdims=True)).astype(np.float32),
        (scripts >= SCRIPT_SHARE * scripts.sum(axis=1, keepdims=True)).T,
        np.log(texts / max(texts.sum(), 1)),
    )


SPAN_TYPE = "struct<lang:string,first_word:int,n_words:int>"
LABEL_TYPE = f"lang_pred string, score double, spans array<{SPAN_TYPE}>"


def _label(model: Model, texts: pa.Array, penalty: float) -> tuple[list, list, list]:
    """Language, share of letters in it, and spans, for each text of a slice."""
    has_letter = pc.match_substring_regex(texts, r"\p{L}").to_pylist()
    if not model.languages:
        return [UNKNOWN] * len(texts), [0.0] * len(texts), [[]] * len(texts)
    words = read_words(texts)
    offsets = words.text_offsets
    labels = viterbi(model.word_scores(words), offsets, model.priors, penalty)
    text_of_word = np.repeat(np.arange(len(texts)), np.diff(offsets))
    size = len(model.languages)
    share = np.bincount(text_of_word * size + labels, words.lengths, len(texts) * size).reshape(-1, size)
    best, total = share.argmax(axis=1), share.sum(axis=1)
    best = np.where(total > 0, best, model.priors.argmax())
    score = np.divide(share.max(axis=1), total, out=np.zeros(len(texts)), where=total > 0)
    begins = np.flatnonzero((np.diff(labels, prepend=-1) != 0) | (np.diff(text_of_word, prepend=-1) != 0))
    runs = np.diff(np.append(begins, len(labels)))
    first = offsets_of(np.bincount(text_of_word[begins], minlength=len(texts)))
    spans = [
        {"lang": model.languages[labels[b]], "first_word": int(b - offsets[text_of_word[b]]), "n_words": int(n)}
        for b, n in zip(begins, runs)
    ]
    return (
        [model.languages[k] if letter else UNKNOWN for k, letter in zip(best, has_letter)],
        [float(x) if letter else 0.0 for x, letter in zip(score, has_letter)],
        [spans[a:b] if letter else [] for a, b, letter in zip(first[:-1], first[1:], has_letter)],
    )


def label_language(texts: Column, model: Model, penalty: float = SWITCH_PENALTY) -> Column:
    """Language of each whole text, its share of the letters, and the spans in word order.

    A text that is null or has no letter is ``und`` with score 0 and no spans, and
    so is every text if the model has learned no language.
    """

    @F.arrow_udf(LABEL_TYPE)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        spans_type = pa.list_(pa.struct([("lang", pa.string()), ("first_word", pa.int32()), ("n_words", pa.int32())]))
        fields = [("lang_pred", pa.string()), ("score", pa.float64()), ("spans", spans_type)]
        for batch in batches:
            # Texts of similar length go together: a slice takes as many steps as its longest text has words.
            places, parts = [np.zeros(0, dtype=np.int64)], [pa.array([], pa.struct(fields))]
            for at, part in similar_slices(batch, SLICE_BYTES):
                places.append(at)
                columns = zip(_label(model, part, penalty), fields)
                parts.append(pa.StructArray.from_arrays([pa.array(c, kind) for c, (_, kind) in columns], [n for n, _ in fields]))
            yield pa.concat_arrays(parts).take(pa.array(np.argsort(np.concatenate(places))))
        release_memory()

    # As a nondeterministic function it is not copied into a filter on its result, which would label all texts twice.
    return apply.asNondeterministic()(texts)


def held_out(id_column: str = "doc_id") -> Column:
    """A third of the documents, by a checksum of their id, that the model never learns from."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def identify(docs: DataFrame) -> DataFrame:
    """Learn from the labelled documents that are not held out, then label all of them.

    One row per input row, repeats included: ``doc_id``, ``held_out``,
    ``lang_pred``, ``score`` and ``spans``. Predictions use the text alone.
    """
    model = train(docs.filter(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"), label_language(F.col("text"), model).alias("label")).select(
        "doc_id", "held_out", "label.*"
    )
