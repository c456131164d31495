"""SentencePiece encoding and decoding by a streaming Viterbi search.

A byte-pair encoding is the one segmentation in which every two neighbouring pieces would
also stay apart if encoded on their own. So each position of a text has exactly one last
piece: one that ends there and stays apart from the last piece of the position where it
starts. The search keeps these back-pointers for a window as long as the longest piece; once
the paths of all positions in the window meet at one boundary, the ids before it can no
longer change and are given out. The ids equal those of the SentencePiece library.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterator, Sequence

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from blackbar.llm.vocabulary import SPACE, Vocabulary

# A run of letters or of other characters with the spaces before it. No piece of the usual
# vocabularies reaches over the edge of such a run, so its ids depend on nothing else.
# (Superscript digits are word characters to `re`, but pieces join them with punctuation.)
RUN = re.compile(rf"{SPACE}*(?:[^\W\d_¹²³]+|(?:[\d_¹²³]|[^\w{SPACE}])+)|{SPACE}+")
ROWS_AT_ONCE = 256
KNOWN_RUNS = 200_000  # twice as many are kept
LONGEST_KNOWN = 40


class PieceCodec:
    """Encodes and decodes texts; remembers the ids of short runs that it has met."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.ids = vocabulary.ids
        self.pieces = {i: p for p, i in self.ids.items()}
        self.longest = max(map(len, self.ids))
        self.runs = RUN if all(RUN.fullmatch(p) for p in self.ids) else re.compile("(?s).+")
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.automaton.add_word(piece, (i + 1, len(piece)))
        self.automaton.make_automaton()
        self.apart: dict[int, bool] = {}
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        spelled = {i: p.replace(SPACE, " ").encode() for i, p in self.pieces.items()}
        spelled |= {i: bytes([b]) for b, i in enumerate(vocabulary.byte_ids)}
        parts = [spelled.get(i, b"") for i in range(max(spelled) + 2)]  # the last one is empty
        self.letters = np.frombuffer(b"".join(parts), np.uint8)
        self.lengths = np.array([len(p) for p in parts])
        self.offsets = np.cumsum(self.lengths) - self.lengths

    def __reduce__(self):
        return PieceCodec, (self.vocabulary,)

    def merged(self, text: str) -> list[str]:
        """The byte-pair encoding of a short text by its definition: the highest score merges first."""
        parts, scores = list(text), self.vocabulary.scores
        while len(parts) > 1:
            gains = [scores.get(a + b, -math.inf) for a, b in zip(parts, parts[1:])]
            best = max(gains)
            if best == -math.inf:
                break
            i = gains.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _stays_apart(self, left: int, right: int) -> bool:
        """Whether the pieces of two codes (or, with left 0, of one) encode to themselves."""
        pair = [self.pieces[code - 1] for code in (left, right) if code]
        return self.merged("".join(pair)) == pair

    def committed(self, text: str) -> Iterator[list[int]]:
        """Ids of `text` (spaces as pieces have them) in stretches, each as soon as it is certain.

        A letter that is no piece gives its UTF-8 bytes; no piece reaches over it.
        """
        apart, window = self.apart, 8 * self.longest
        # For each position since `base`: the code (id + 1, 0 for none) of the last piece, its start.
        codes, starts, base, size = [0], [0], 0, 1
        for letter, (code, length) in self.automaton.iter(text):
            here = letter + 1 - base
            if here < size:  # a longer piece ends here already
                continue
            while here > size:
                codes.append(0)
                starts.append(size - 1)
                size += 1
            start = here - length
            if start < 0:
                continue
            pair = codes[start] << 20 | code
            if pair not in apart:
                apart[pair] = self._stays_apart(pair >> 20, code)
            if apart[pair]:
                codes.append(code)
                starts.append(start)
                size += 1
                if here >= window and (met := self._meeting(starts)):
                    yield self._path(text, base, codes, starts, met)
                    codes, starts = codes[met:], [max(0, s - met) for s in starts[met:]]
                    base, size = base + met, size - met
        while size <= len(text) - base:
            codes.append(0)
            starts.append(size - 1)
            size += 1
        yield self._path(text, base, codes, starts, size - 1)

    def _meeting(self, starts: list[int]) -> int:
        """The last boundary that the paths of all positions a coming piece can start at pass."""
        paths = set(range(len(starts) - self.longest, len(starts)))
        while len(paths) > 1:
            furthest = max(paths)
            paths.remove(furthest)
            paths.add(starts[furthest])
        return paths.pop()

    def _path(self, text: str, base: int, codes: list[int], starts: list[int], end: int) -> list[int]:
        ids: list[int] = []
        while end:
            if codes[end]:
                ids.append(codes[end] - 1)
            else:
                letter = text[base + end - 1].encode("utf-8", "replace")
                ids.extend(self.vocabulary.byte_ids[b] for b in reversed(letter))
            end = starts[end]
        return ids[::-1]

    def _ids(self, run: str) -> bytes:
        """The ids of one or more whole runs, remembered if short."""
        ids = self.older.get(run)
        if ids is None:
            runs = self.runs.findall(run)
            if len(runs) > 1:
                ids = b"".join([self.known.get(r) or self._ids(r) for r in runs])
            else:
                ids = array("i", [i for part in self.committed(run) for i in part]).tobytes()
        if len(run) <= LONGEST_KNOWN:
            if len(self.known) >= KNOWN_RUNS:
                self.older, self.known = self.known, {}
            self.known[run] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """The ids (int32) of a text; none for an empty one."""
        if not text:
            return np.empty(0, np.int32)
        if text[0] == " " or "  " in text or SPACE in text or self.runs is not RUN:
            parts = self.runs.findall(SPACE + text.replace(" ", SPACE))
        else:  # no run holds more than one space: a word with the space before it is whole runs
            parts = (SPACE + text.replace(" ", " " + SPACE)).split(" ")
        return np.frombuffer(b"".join([self.known.get(p) or self._ids(p) for p in parts]), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids.

        Control ids and ids outside the vocabulary stand for nothing; broken UTF-8 becomes U+FFFD.
        """
        none = len(self.lengths) - 1
        ids = np.where((ids < 0) | (ids > none), none, ids)
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        at = np.repeat(self.offsets[ids] - ends + lengths, lengths) + np.arange(lengths.sum())
        return self.letters[at].tobytes().decode("utf-8", "replace").removeprefix(" ")


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, keep: Sequence[str], text: str = "text", check: bool = False
) -> DataFrame:
    """The columns `keep` of `docs` and the ids of each whole text as `ids` (array<int>).

    With `check`, `round_trip` says whether the ids decode to the text. Both are null for a null text;
    columns of these names in `keep` are replaced. Texts are handled a few at a time, so that the ids
    of a whole batch are never in memory at once.
    """
    codec = docs.sparkSession.sparkContext.broadcast(PieceCodec(vocabulary))
    keep = [c for c in keep if c.lower() not in ("ids", "round_trip")]
    rows = docs.select(*keep, docs[text].alias("text to encode"))
    schema = StructType(rows.schema.fields[:-1]).add("ids", ArrayType(IntegerType()))
    if check:
        schema = schema.add("round_trip", "boolean")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                texts = part.column(len(keep)).to_pylist()
                ids = [None if t is None else codec.value.encode(t) for t in texts]
                columns = [*part.columns[:-1], pa.array(ids, pa.list_(pa.int32()))]
                if check:
                    columns.append(pa.array([None if t is None else codec.value.decode(i) == t for t, i in zip(texts, ids)], pa.bool_()))
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return rows.mapInArrow(encode, schema)


def with_text(rows: DataFrame, vocabulary: Vocabulary, ids: str = "ids", to: str = "text") -> DataFrame:
    """`rows` with the text of each array of ids; null for a null array.

    The text is the encoded one, but for a literal U+2581, which pieces use for the space.
    """
    codec = rows.sparkSession.sparkContext.broadcast(PieceCodec(vocabulary))

    @F.pandas_udf("string")
    def decode(arrays: pd.Series) -> pd.Series:
        return arrays.map(codec.value.decode, na_action="ignore")

    return rows.withColumn(to, decode(rows[ids]))
