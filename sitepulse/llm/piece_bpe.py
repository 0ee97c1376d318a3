"""Encoding and decoding text with a piece vocabulary whose merges are ranked by score.

The encoder never replays the merges of a text. It keeps a prefix table: for the text
up to each character, the one token its encoding ends with. An automaton finds all
pieces that end at a character; a piece is the last token there exactly if it may follow
the last token of the text before it, that is, if the merges turn the two pieces' text
into just these two. Reading the table backwards from the end gives the ids.

Merges never cross a place whose two characters stand side by side in no piece. A
text is cut there, and a task encodes each distinct part once. Runs of spaces have the
lowest score of all, so they are put together last, from the spaces that are left over.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from sitepulse.llm.ragged import offsets_of, take_rows, text_slices

#: Bytes of text handled at once in a task.
SLICE_BYTES = 2 << 20
#: Distinct parts, and pairs of tokens, that a task remembers before it starts anew.
TABLE_PARTS, TABLE_PAIRS = 300_000, 500_000
#: How the vocabulary writes a space.
SPACE = "▁"

ROUND_TRIP_TYPE = "n_tokens long, ids_sha256 string, decoded_sha256 string"


class PieceVocabulary:
    """Pieces of a model file, with what may stand side by side."""

    def __init__(self, model: str):
        source = SentencePieceProcessor(model_file=model)
        numbers = range(source.get_piece_size())
        self.begin, self.end = source.bos_id(), source.eos_id()
        self.bytes = {int(source.id_to_piece(i)[1:-1], 16): i for i in numbers if source.is_byte(i)}
        other = {i for i in numbers if source.is_control(i) or source.is_unknown(i)} | set(self.bytes.values())
        self.texts = {i: source.id_to_piece(i).replace(SPACE, " ") for i in numbers if i not in other}
        self.runs = {len(t): i for i, t in self.texts.items() if not t.strip(" ")}
        self.space = self.runs[1]
        self.scores = {t: source.get_score(i) for i, t in self.texts.items() if t.strip(" ") or t == " "}
        self.numbers = {t: i for i, t in self.texts.items() if t in self.scores}
        spelled = [b""] * len(numbers)
        for i, text in self.texts.items():
            spelled[i] = text.encode()
        for value, i in self.bytes.items():
            spelled[i] = bytes([value])
        self.spelled = pa.array(spelled, pa.binary())
        self.joined = self._joined()

    def _joined(self) -> np.ndarray:
        """For each pair of bytes, whether a cut between them could part a piece or a character."""
        table = np.zeros((256, 256), dtype=bool)
        for text in self.scores:
            raw = text.encode()
            table[list(raw[:-1]), list(raw[1:])] = True
        table[:, 0x80:0xC0] = True
        return table.ravel()

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text, by merging the best-ranked neighbours again and again."""
        parts = list(text)
        while len(parts) > 1:
            ranked = [(self.scores.get(a + b, -np.inf), -k) for k, (a, b) in enumerate(zip(parts, parts[1:]))]
            score, k = max(ranked)
            if score == -np.inf:
                break
            parts[-k : 2 - k] = [parts[-k] + parts[1 - k]]
        return parts


class PieceEncoder:
    """Encodes batches of texts, each distinct part once."""

    def __init__(self, model: str, table_parts: int = TABLE_PARTS, table_pairs: int = TABLE_PAIRS):
        self.vocabulary = PieceVocabulary(model)
        self.automaton = ahocorasick.Automaton()
        for text, number in self.vocabulary.numbers.items():
            self.automaton.add_word(text, (len(text), number))
        self.automaton.make_automaton()
        self.table_parts, self.table_pairs = table_parts, table_pairs
        self.parts: dict[str, bytes] = {}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.space_runs: dict[int, np.ndarray] = {}

    def may_follow(self, left: int, right: int) -> bool:
        """Whether the merges leave two tokens apart and whole; ``left`` is -1 where nothing can merge."""
        key = (left, right)
        if key not in self.pairs:
            if len(self.pairs) >= self.table_pairs:
                self.pairs.clear()
            texts = [self.vocabulary.texts[number] for number in key if number >= 0]
            self.pairs[key] = self.vocabulary.merged("".join(texts)) == texts
        return self.pairs[key]

    def encode_part(self, part: str) -> bytes:
        """Ids of one part, from the last token of each of its prefixes."""
        # A character that no piece holds keeps -1 and is spelled in bytes.
        last, widths = [-1] * len(part), [1] * len(part)
        for end, (length, number) in self.automaton.iter(part):
            if last[end] < 0:
                start = end - length
                if self.may_follow(last[start] if start >= 0 else -1, number):
                    last[end], widths[end] = number, length
        ids: list[int] = []
        at = len(part) - 1
        while at >= 0:
            if last[at] >= 0:
                ids.append(last[at])
            else:
                ids.extend(self.vocabulary.bytes[b] for b in reversed(part[at].encode()))
            at -= widths[at]
        return struct.pack(f"<{len(ids)}I", *reversed(ids))

    def _run_of_spaces(self, length: int) -> np.ndarray:
        """Tokens of a run of single spaces: the leftmost grows as long as there is a piece for it."""
        if length not in self.space_runs:
            runs = self.vocabulary.runs
            longest, done, left = max(runs), [], length
            while left:
                size = 1
                # It takes the space after it, or the next run once that has grown to the right length.
                while size < min(left, longest):
                    step = next((s for s in range(1, min(left, longest) - size + 1) if size + s in runs), None)
                    if step is None or any(s not in runs for s in range(1, step + 1)):
                        break
                    size += step
                done.append(runs[size])
                left -= size
            self.space_runs[length] = np.array(done, dtype=np.uint32)
        return self.space_runs[length]

    def _join_spaces(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Put neighbouring single spaces of a text together."""
        single = np.flatnonzero(ids == self.vocabulary.space)
        new = np.diff(single, prepend=-2) != 1
        new |= np.isin(single, offsets)
        begins = np.flatnonzero(new)
        lengths = np.diff(np.append(begins, len(single)))
        begins, lengths = single[begins[lengths > 1]], lengths[lengths > 1]
        if not len(begins):
            return ids, offsets
        ids, kept = ids.copy(), np.ones(len(ids), dtype=bool)
        for length in np.unique(lengths):
            tokens, at = self._run_of_spaces(int(length)), begins[lengths == length][:, None]
            ids[at + np.arange(len(tokens))] = tokens
            kept[at + np.arange(len(tokens), length)] = False
        return ids[kept], offsets_of(kept)[offsets]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and the offsets of each text."""
        texts = pc.replace_substring(texts, SPACE, " ")
        # The model puts a space before every text that is not empty.
        texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
        ends = offsets_of(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        raw = "".join(texts.to_pylist()).encode()
        data = np.frombuffer(raw, dtype=np.uint8)
        cut = np.ones(len(data) + 1, dtype=bool)
        cut[1:-1] = ~self.vocabulary.joined[(data[:-1].astype(np.uint16) << 8) + data[1:]]
        cut[ends] = True
        begins = np.flatnonzero(cut).astype(np.int32)
        parts = pa.StringArray.from_buffers(len(begins) - 1, pa.py_buffer(begins), pa.py_buffer(raw)).dictionary_encode()
        if len(self.parts) > self.table_parts:
            self.parts.clear()
        found = []
        for part in parts.dictionary.to_pylist():
            ids = self.parts.get(part)
            if ids is None:
                ids = self.parts[part] = self.encode_part(part)
            found.append(ids)
        flat = np.frombuffer(b"".join(found), dtype="<u4")
        bounds = offsets_of(np.fromiter(map(len, found), dtype=np.int64, count=len(found)) // 4)
        ids, offsets = take_rows(flat, bounds, parts.indices.to_numpy())
        return self._join_spaces(ids, offsets[np.searchsorted(begins, ends)])

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """Text of each row of ids in UTF-8, without the space put before it."""
        pieces = self.vocabulary.spelled.take(pa.array(ids))
        raw = memoryview(pieces.buffers()[2] or b"")
        bounds = np.frombuffer(pieces.buffers()[1], dtype=np.int32, count=len(pieces) + 1)[offsets].tolist()
        texts = [bytes(raw[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        return [text[1:] if text.startswith(b" ") else text for text in texts]


def round_trip(texts: Column, model: str) -> Column:
    """Token count and digests of the ids, begin and end included, and of the text decoded from them.

    ``ids_sha256`` covers the ids as little-endian unsigned 32-bit integers,
    ``decoded_sha256`` the decoded text in UTF-8. A null text counts as empty: its
    ids are begin and end.
    """

    @F.arrow_udf(ROUND_TRIP_TYPE)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = PieceEncoder(model)
        begin, end = (struct.pack("<I", i) for i in (encoder.vocabulary.begin, encoder.vocabulary.end))
        for batch in batches:
            counts, id_digests, text_digests = [], [], []
            for texts in text_slices(batch, SLICE_BYTES):
                ids, offsets = encoder.encode(texts)
                raw, bounds = memoryview(np.ascontiguousarray(ids)).cast("B"), offsets.tolist()
                counts.extend(b - a + 2 for a, b in zip(bounds[:-1], bounds[1:]))
                for a, b in zip(bounds[:-1], bounds[1:]):
                    digest = hashlib.sha256(begin)
                    digest.update(raw[4 * a : 4 * b])
                    digest.update(end)
                    id_digests.append(digest.hexdigest())
                text_digests.extend(hashlib.sha256(text).hexdigest() for text in encoder.decode(ids, offsets))
            yield pa.StructArray.from_arrays(
                [pa.array(counts, pa.int64()), pa.array(id_digests, pa.string()), pa.array(text_digests, pa.string())],
                ["n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return apply(texts)


def round_trip_documents(docs: DataFrame, model: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every document and decode its ids again.

    One row per input row, repeats included: document id, ``n_tokens`` and the
    two digests of ``round_trip``. Other input columns are ignored.
    """
    return docs.select(F.col(id_column).alias("doc_id"), round_trip(F.col(text_column), model).alias("coded")).select(
        "doc_id", "coded.*"
    )
