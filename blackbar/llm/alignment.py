"""Which tokens of two tokenizers cover the same bytes, over a whole corpus.

Both tokenizers cut a text at every single space before a word, so it is aligned word by word,
and each distinct word only once in a task. Where one token of each spans the same bytes, the
second id follows from the first by an array over the vocabulary; such links are counted in
vectors as long as the vocabulary. Only the pairs of ids in all other groups are counted by key.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import chain, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from blackbar.llm.lookups import MOST_FREQUENT, add_rare_parts, frequent_parts, rest_array
from blackbar.llm.token_counts import UNUSUAL
from blackbar.llm.vocabulary import SPACE
from blackbar.session import stored

# How A cuts a text into words before it encodes them.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
BEFORE_WORD = re.compile(r"(?<=\S)(?= \S)")
SPACES_MEET = re.compile(r"\s(?= )| (?=\s|$)")
KNOWN_LETTERS = 500_000  # of the words that are remembered; twice as many are kept
BYTES_AT_ONCE = 300_000  # of texts, besides the last one
RESULTS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


class Aligned(NamedTuple):
    """One word: its groups as text, its numbers of A tokens, B tokens and groups, and its links.

    `same` are the A ids (int32) of links that follow from the vocabulary, `pairs` the codes
    (int64) of the others.
    """

    groups: str
    n_a: int
    n_b: int
    n_groups: int
    same: bytes
    pairs: bytes


def _letter_bytes() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves; the other bytes follow from U+0100 on.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(own))
    return {chr(b): b for b in own} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Aligner:
    """Aligns words (each with the one space before it) between a byte-level tokenizer A, given as
    JSON, and a SentencePiece model B, given as bytes."""

    def __init__(self, a: str, b: bytes):
        self.a, self.b = a, b
        self.first = Tokenizer.from_str(a)
        self.first.encode_special_tokens = True
        self.first.no_truncation()
        self.first.no_padding()
        merged = [self.first.token_to_id("".join(m).replace(" ", "")) for m in json.loads(a)["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("the ids of tokenizer A do not follow the order of its merges")
        self.second = sentencepiece.SentencePieceProcessor(model_proto=b)
        byte, special = _letter_bytes(), {t["id"] for t in json.loads(a)["added_tokens"]}
        spelled = {i: bytes(byte[c] for c in t) for t, i in self.first.get_vocab().items() if i not in special}
        self.a_bytes = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        self.b_bytes = [self._piece_bytes(i) for i in range(self.second.vocab_size())]
        bytes_first = sorted(range(len(self.b_bytes)), key=self.second.is_byte, reverse=True)
        ids = {self.b_bytes[i]: i for i in bytes_first}  # a piece goes before a single byte
        self.same = np.array([ids.get(p, -1) for p in self.a_bytes])
        self.a_sizes, self.b_sizes = np.array([*map(len, self.a_bytes)]), np.array([*map(len, self.b_bytes)])
        self.marked_ids = np.array([[f"{i}{m}" for i in range(max(len(self.a_bytes), len(self.b_bytes)))] for m in ",|;\n"], object)
        # the same tokenizer, three times as fast, for texts whose letters and digits both know
        self.quick = tiktoken.Encoding("A", pat_str=WORDS, mergeable_ranks={p: i for i, p in enumerate(self.a_bytes) if p}, special_tokens={})
        self.known: dict[str, Aligned | None] = {}
        self.older: dict[str, Aligned | None] = {}
        self.letters = 0  # of the words in `known`

    def __reduce__(self):
        return Aligner, (self.a, self.b)

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.second.id_to_piece(i)
        if self.second.is_byte(i):
            return bytes([int(piece[1:-1], 16)])
        if SPACE in piece.lstrip(SPACE):
            raise ValueError("model B has pieces that reach over a space")
        return b"" if self.second.is_control(i) or self.second.is_unknown(i) else piece.replace(SPACE, " ").encode()

    def words(self, text: str) -> list[str]:
        """The words of a text, each without the one space before it."""
        if SPACES_MEET.search(f" {text}"):
            return [w[1:] for w in BEFORE_WORD.split(f" {text}")]
        return text.split(" ")

    def of(self, words: list[str]) -> list[Aligned | None]:
        """The groups and links of each word; None where the tokens of A or B do not spell it.

        Words are aligned once and remembered until they have not been met for long.
        """
        if self.letters > KNOWN_LETTERS:
            self.known, self.older, self.letters = {}, self.known, 0
        known, older = self.known, self.older
        new = {w for w in words if w not in known}
        self.letters += sum(map(len, new))
        known.update({w: older[w] for w in new if w in older})
        known.update(self._align([w for w in new if w not in known]))
        return [known[w] for w in words]

    def _first_ids(self, word: str) -> list[int]:
        return self.first.encode(f" {word}", add_special_tokens=False).ids

    def _spelled(self, word: str) -> bool:
        a, b = [self.a_bytes[i] for i in self._first_ids(word)], [self.b_bytes[i] for i in self.second.encode(word)]
        return b"".join(a) == b"".join(b) == f" {word}".encode()

    def _align(self, words: list[str]) -> dict[str, Aligned | None]:
        """Align different words, all at once, as if they were one text."""
        possible = [w for w in words if SPACE not in w]
        if not possible:
            return dict.fromkeys(words)
        usual, unusual = [], []
        for w in possible:
            (unusual if UNUSUAL.search(w) or not w or w[-1].isspace() else usual).append(w)
        ids = self.quick.encode_ordinary(f" {' '.join(usual)}") if usual else []
        a = np.array([*ids, *chain.from_iterable(map(self._first_ids, unusual))])
        ordered = usual + unusual
        second = self.second.encode(ordered, num_threads=1)
        b, n_b = np.fromiter(chain.from_iterable(second), np.int64), np.array([*map(len, second)])
        a_ends, b_ends = self.a_sizes[a].cumsum(), self.b_sizes[b].cumsum()
        text, byte_ends = f" {' '.join(ordered)}".encode(), np.array([len(w.encode()) + 1 for w in ordered]).cumsum()
        b_counts = n_b.cumsum()
        spelled = b"".join([self.a_bytes[i] for i in a.tolist()]) == b"".join([self.b_bytes[i] for i in b.tolist()]) == text
        if not spelled or (b_ends[b_counts - 1] != byte_ends).any():
            return dict.fromkeys(words) | self._align([w for w in possible if self._spelled(w)])
        a_counts = np.searchsorted(a_ends, byte_ends) + 1

        # a token of A shares bytes with those of B from the one that holds its first byte to the one that holds its last
        from_b, to_b = np.searchsorted(b_ends, a_ends - self.a_sizes[a], "right"), np.searchsorted(b_ends, a_ends)
        n_links = to_b - from_b + 1
        link_ends = n_links.cumsum()
        link_a = np.repeat(a, n_links)
        link_b = b[np.arange(link_ends[-1]) + np.repeat(to_b + 1 - link_ends, n_links)]
        follows = self.same[link_a] == link_b
        same, pairs = link_a[follows].astype(np.int32).tobytes(), (link_a * len(self.b_bytes) + link_b)[~follows].tobytes()

        # groups end where tokens of both end; of each group, the ids of A go before those of B
        a_last, b_last = b_ends[to_b] == a_ends, np.isin(b_ends, a_ends, assume_unique=True)
        place = np.concatenate([2 * (a_last.cumsum() - a_last), 2 * (b_last.cumsum() - b_last) + 1])
        order = place.argsort(kind="stable")
        mark = np.where(np.diff(place[order], append=-1) == 0, 0, 1 + place[order] % 2)
        mark[a_counts + b_counts - 1] = 3
        groups = "".join(self.marked_ids[mark, np.concatenate([a, b])[order]].tolist()).split("\n")

        n_a, n_groups = np.diff(a_counts, prepend=0), np.diff(a_last.cumsum()[a_counts - 1], prepend=0)
        links_before = link_ends[a_counts - 1]
        same_before = np.concatenate([[0], follows.cumsum()])[links_before]
        same_at, pairs_at = [0, *(4 * same_before).tolist()], [0, *(8 * (links_before - same_before)).tolist()]
        links = [same[i:j] for i, j in pairwise(same_at)], [pairs[i:j] for i, j in pairwise(pairs_at)]
        found = dict(zip(ordered, map(Aligned, groups, n_a.tolist(), n_b.tolist(), n_groups.tolist(), *links)))
        return found if len(found) == len(words) else dict.fromkeys(words) | found


def aligned_texts(docs: DataFrame, aligner: Broadcast, keep: Sequence[str], text: str) -> DataFrame:
    """The columns `keep`, the numbers and the hash of each text, and its
    links: the A ids of those that follow from the vocabulary, and the codes of the others."""
    rows = docs.select(*keep, docs[text].alias("text to align"))
    added = StructType.fromDDL("n_a long, n_b long, n_groups long, groups_sha256 string, `same links` array<int>, `other links` array<long>")
    schema = StructType(rows.schema.fields[:-1] + added.fields)
    nothing = Aligned("", 0, 0, 0, b"", b"")

    def whole(words: list[Aligned | None]) -> tuple:
        if not words or None in words:
            words = [nothing]
        groups, n_a, n_b, n_groups, same, pairs = zip(*words)
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups[0] else ""
        links = np.frombuffer(b"".join(same), np.int32), np.frombuffer(b"".join(pairs), np.int64)
        return sum(n_a), sum(n_b), sum(n_groups), digest, *links

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            bytes_before = np.cumsum([0, *pc.fill_null(pc.binary_length(batch.column(len(keep))), 0).to_numpy()[:-1]])
            starts = np.flatnonzero(np.diff(bytes_before // BYTES_AT_ONCE, prepend=-1)).tolist()
            for start, end in pairwise([*starts, batch.num_rows]):
                part = batch.slice(start, end - start)
                texts = part.column(len(keep)).to_pylist()
                words = [aligner.value.words(t) if t else [] for t in texts]
                known = iter(aligner.value.of([w for text in words for w in text]))
                found = zip(*[whole([*islice(known, len(text))]) for text in words])
                types = [pa.int64()] * 3 + [pa.string(), pa.list_(pa.int32()), pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *map(pa.array, found, types)], schema.names)

    return rows.mapInArrow(align, schema)


def link_counts(aligned: DataFrame, aligner: Broadcast) -> DataFrame:
    """How many links of the corpus each pair of ids has: `part` (its code), `n`, and `same`, which
    says whether the pair is one that follows from the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        same = aligner.value.same
        vector = np.zeros(len(same), np.int64)
        for batch in batches:
            vector += np.bincount(batch.column(0).flatten().to_numpy(), minlength=len(same))
        a = np.flatnonzero(vector)
        yield pa.RecordBatch.from_arrays([pa.array(a * len(aligner.value.b_bytes) + same[a]), pa.array(vector[a])], ["part", "n"])

    regular = aligned.select("same links").mapInArrow(count, "part long, n long").groupBy("part").agg(F.sum("n").alias("n"))
    others = aligned.select(F.explode("other links").alias("part")).groupBy("part").agg(F.count("*").alias("n"))
    both = regular.withColumn("same", F.lit(True)).unionByName(others.withColumn("same", F.lit(False)))
    return both.groupBy("part").agg(F.sum("n").alias("n"), F.max("same").alias("same"))


def align_tokenizers(
    docs: DataFrame, a: str, b: bytes, keep: Sequence[str], text: str = "text", most_frequent: int = MOST_FREQUENT
) -> DataFrame:
    """The columns `keep` of `docs` and how the tokens of A and B align in each text.

    A is the JSON of a byte-level tokenizer and encodes a space and the text; B is a SentencePiece
    model that adds this space itself. Special tokens written in a text are plain text. Byte
    offsets at which tokens of both end cut a text into groups; two tokens are linked where they
    share bytes. Per text:

    * `n_a`, `n_b`, `n_groups`, `n_links`: tokens of A and B, groups and links
    * `n_best`: links whose pair of ids is the most frequent one of its B id in the corpus
    * `count_sum`: the corpus counts of the pairs of all links, added up
    * `groups_sha256`: of the groups as text, such as `a1,a2|b1;a3|b2,b3`

    A text that is null, empty or not spelled by the tokens of both (such as one with U+2581) has
    zeros and an empty hash, and its links do not count. Repeated rows all count. Columns of these
    names in `keep` are replaced.
    """
    context = docs.sparkSession.sparkContext
    aligner = context.broadcast(Aligner(a, b))
    keep = [c for c in keep if c.lower() not in RESULTS]
    aligned = stored(aligned_texts(docs, aligner, keep, text))
    counts = stored(link_counts(aligned, aligner))
    size_b = len(aligner.value.b_bytes)
    b_id = F.col("part") % size_b
    highest = counts.groupBy(b_id.alias("b")).agg(F.max("n").alias("highest"))  # no more rows than B has ids
    best = (F.col("n") == F.col("highest")).cast("long").alias("n_best")
    table = stored(counts.join(F.broadcast(highest), b_id == F.col("b")).select("part", "n", "same", best, F.col("n").alias("count_sum")))
    frequent = frequent_parts(table, most_frequent, also=F.col("same")).sort_values("part")
    links = context.broadcast(tuple(frequent[c].to_numpy(np.int64) for c in ("part", "n_best", "n")))
    own = StructType([f for f in aligned.schema.fields if f.name not in ("same links", "other links")])
    added = StructType.fromDDL("n_links long, n_best long, count_sum long, `rare parts` array<struct<part: long, times: long>>")
    schema = StructType(own.fields + added.fields)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        same, (known, n_best, n) = aligner.value.same, links.value
        for batch in batches:
            rows, rest = [], []
            for regular, others in zip(*batch.columns[-2:]):
                a = regular.values.to_numpy()
                pairs = np.concatenate([a * np.int64(size_b) + same[a], others.values.to_numpy()])
                at = np.minimum(np.searchsorted(known, pairs), max(0, len(known) - 1))
                found = known[at] == pairs if len(known) else np.zeros(len(pairs), bool)
                rest.append(Counter(pairs[~found].tolist()))
                at = at[found]
                rows.append((len(pairs), n_best[at].sum(), n[at].sum()))
            sums = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], *map(pa.array, sums), rest_array(rest, pa.int64())], schema.names)

    summed = add_rare_parts(aligned.mapInArrow(add_up, schema), table, ["n_best", "count_sum"])
    return summed.select(*keep, *RESULTS)
