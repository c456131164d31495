"""Language identification with unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary. A word's
probability in a language is the sum over all ways to cut it into pieces of the product
of their probabilities, which the forward algorithm computes from left to right. The words of
a text are independent, so their log probabilities add up.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blackbar.llm.pieces import encode_texts
from blackbar.llm.vocabulary import SPACE, Vocabulary

WORD = re.compile(r"[^\W\d_]+")
UNDETERMINED = "und"
SAMPLE_PER_LANGUAGE = 2000
PRIOR = 1000.0  # weight of the overall piece probabilities, in pieces
KNOWN_WORDS = 500_000
AT_ONCE = 20_000
GROUP_WORDS = 400_000
RESCALE = 8


class WordScorer:
    """Log probabilities of words in several languages.

    `chance` has a row per vocabulary piece and a column per language; its last row is the
    chance of a letter that is no piece.
    """

    def __init__(self, pieces: list[str], chance: np.ndarray):
        self.chance = chance
        self.automaton = ahocorasick.Automaton()
        for i, piece in enumerate(pieces):
            self.automaton.add_word(piece, i)
        self.automaton.make_automaton()
        self.single = {p for p in pieces if len(p) == 1}
        self.lengths = np.array([len(p) for p in pieces] + [1])
        self.longest = int(self.lengths.max())

    def matches(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """First position of each word in the joined words; end, start and piece of each match.

        Positions lie between letters. Letters that are no piece match the last row of `chance`.
        """
        joined = "\n".join(SPACE + w for w in words)
        first = np.cumsum([0] + [len(w) + 2 for w in words])
        found = np.fromiter(self.automaton.iter(joined), dtype=[("letter", np.int64), ("piece", np.int64)])
        end, piece = found["letter"] + 1, found["piece"]
        odd = {c for c in set(joined) if c not in self.single and c != "\n"}
        if odd:
            at = np.array([i for i, c in enumerate(joined) if c in odd], dtype=np.int64)
            end = np.concatenate([end, at + 1])
            piece = np.concatenate([piece, np.full(len(at), len(self.lengths) - 1)])
        return first, end, end - self.lengths[piece], piece

    def forward(self, words: list[str]) -> np.ndarray:
        """A row of log probabilities per word, all words advancing one letter at a time."""
        first, end, start, piece = self.matches(words)
        word = np.searchsorted(first, start, side="right") - 1
        step = end - first[word]
        order = np.argsort(step, kind="stable")
        end, start, piece = end[order], start[order], piece[order]
        bounds = np.searchsorted(step[order], np.arange(1, step.max() + 2))
        total = np.zeros((first[-1], self.chance.shape[1]))
        total[first[:-1]] = 1.0
        logs = np.zeros((len(words), self.chance.shape[1]))
        length = np.diff(first) - 1
        for t in range(1, int(length.max()) + 1):
            at = slice(bounds[t - 1], bounds[t])
            np.add.at(total, end[at], total[start[at]] * self.chance[piece[at]])
            if t % RESCALE == 0:  # long words would underflow
                alive = np.flatnonzero(length > t)
                if len(alive):
                    rows = first[alive][:, None] + t - np.arange(min(self.longest, t + 1))
                    top = total[rows].max(axis=1)
                    total[rows] /= top[:, None, :]
                    logs[alive] += np.log(top)
        return logs + np.log(total[first[:-1] + length])


class LanguageModel:
    """Piece probabilities per language. Keeps the scores of words that it has met."""

    def __init__(self, languages: list[str], pieces: list[str], chance: np.ndarray):
        self.languages, self.pieces, self.chance = languages, pieces, chance
        self.scorer = WordScorer(pieces, chance)
        self.known: dict[str, int] = {}
        self.scores = np.zeros((0, len(languages)))

    def __reduce__(self):
        return LanguageModel, (self.languages, self.pieces, self.chance)

    def _learn(self, words: set[str]) -> None:
        """Score the words that are not known yet, forgetting the others if there are too many."""
        new = sorted(words - self.known.keys(), key=len)
        if len(self.known) + len(new) > len(self.scores):
            self.known, new = {}, sorted(words, key=len)
            self.scores = np.zeros((max(KNOWN_WORDS, len(new)), len(self.languages)))
        for i in range(0, len(new), AT_ONCE):
            part = new[i : i + AT_ONCE]
            ids = range(len(self.known), len(self.known) + len(part))
            self.scores[ids.start : ids.stop] = self.scorer.forward(part)
            self.known.update(zip(part, ids))

    def best(self, texts: Iterable[str | None]) -> Iterator[tuple[str, float]]:
        """The most probable language of each text and its probability among those learned.

        Texts are taken in groups of so many words that new words are scored many at a time.
        """
        group: list[list[str]] = []
        words = 0
        for text in texts:
            found = WORD.findall(text.lower()) if text and self.languages else []
            group.append([w for w in found if w.isalpha() or any(map(str.isalpha, w))])  # not numbers such as ½
            words += len(group[-1])
            if words >= GROUP_WORDS:
                yield from self._best(group)
                group, words = [], 0
        yield from self._best(group)

    def _best(self, group: list[list[str]]) -> Iterator[tuple[str, float]]:
        self._learn({w for words in group for w in words})
        for words in group:
            if not words:
                yield UNDETERMINED, 0.0
                continue
            total = self.scores[[self.known[w] for w in words]].sum(axis=0)
            top = int(total.argmax())
            yield self.languages[top], float(1 / np.exp(total - total[top]).sum())


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """`docs` with `lang_pred` and `score` (0 to 1) for each whole text.

    `und` with score 0 stands for a text that is null or has no letter, and for every text if
    the model has no language. Ties go to the language that is first in code-point order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(shared.value.best(texts), columns=["lang_pred", "score"])

    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    return docs.withColumn("found", identify(docs[text])).select(*kept, "found.lang_pred", "found.score")


def fit_languages(
    docs: DataFrame, vocabulary: Vocabulary, per_language: int = SAMPLE_PER_LANGUAGE
) -> LanguageModel:
    """Learn piece probabilities from (doc_id, text, lang), from about `per_language` texts each.

    The sample is drawn by a hash of doc_id. Pieces are counted as the vocabulary's own
    encoding cuts the lower-cased texts. Rows with a null text or lang are left out; languages
    are taken as they are named.
    """
    docs = docs.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["n"] for r in docs.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    pairs = [F.lit(x) for lang, n in sizes.items() for x in (lang, per_language / n)]
    sample = docs.where(place < F.create_map(*pairs)[F.col("lang")]) if sizes else docs
    counts = (
        encode_texts(sample.withColumn("text", F.lower("text")), vocabulary, keep=["lang"])
        .select("lang", F.explode("ids").alias("id"))
        .groupBy("lang", "id")
        .agg(F.count("*").alias("n"))
        .toPandas()
    )
    languages, pieces = sorted(sizes), list(vocabulary.ids)
    row = {i: r for r, i in enumerate(vocabulary.ids.values())}
    count = np.zeros((len(pieces) + 1, len(languages)))  # the last row: letters that are no piece
    at = counts["id"].map(lambda i: row.get(i, len(pieces))).to_numpy(int)
    np.add.at(count, (at, counts["lang"].map(languages.index).to_numpy(int)), counts["n"].to_numpy(float))
    overall = (count.sum(axis=1, keepdims=True) + 0.1) / (count.sum() + 0.1 * len(count))
    return LanguageModel(languages, pieces, (count + PRIOR * overall) / (count.sum(axis=0) + PRIOR))
