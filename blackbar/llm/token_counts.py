"""Token counts of texts without encoding the texts.

A byte-level tokenizer first cuts a text into words (pre-tokens) and encodes each on its own.
So the pieces of each distinct word are counted once for the whole corpus, and a text's
count is the sum over its words. No token id of a text is ever made.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from blackbar.llm.lookups import MOST_FREQUENT, add_rare_parts, frequent_parts, rest_array
from blackbar.session import stored

# The words of a byte-level tokenizer for texts in which Python's letters, digits and spaces are the tokenizer's.
WORD = re.compile(r"'(?:[stmd]|re|ve|ll)| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
# Any other character: outside these scripts, or a number that is no decimal digit.
UNUSUAL = re.compile(r"[^\t-\r -\xb1\xb4-\xb8\xba\xbb\xbf-ԯ‐-‧€ぁ-ゖァ-ヺ一-龥가-힣]")
WORDS_AT_ONCE = 500_000


class WordCutter:
    """Cuts texts into the words of a tokenizer (its JSON) and counts the tokens of a word."""

    def __init__(self, tokenizer: str):
        self.json, settings = tokenizer, json.loads(tokenizer)
        cut, special = settings["pre_tokenizer"], settings["added_tokens"]
        plain = cut["type"] == "ByteLevel" and cut.get("use_regex", True) and not cut["add_prefix_space"]
        if not plain or settings["normalizer"] or any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in special):
            raise ValueError("only byte-level tokenizers that change no text are supported")
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        names = sorted((t["content"] for t in special), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, names)) or r"(?!)")

    def __reduce__(self):
        return WordCutter, (self.json,)

    def words(self, text: str) -> list[str]:
        """The words of a text, special tokens among them."""
        found, start = [], 0
        for special in self.special.finditer(text):
            found += self._words(text[start : special.start()])
            found.append(special.group())
            start = special.end()
        return found + self._words(text[start:]) if found else self._words(text)

    def _words(self, text: str) -> list[str]:
        if UNUSUAL.search(text):
            return [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        return WORD.findall(text)

    def tokens(self, word: str) -> int:
        return len(self.tokenizer.encode(word, add_special_tokens=False).ids)


def word_tokens(docs: DataFrame, cutter: WordCutter, text: str = "text") -> DataFrame:
    """One row per distinct word of all texts: `part`, its occurrences `n` and its `n_tokens`."""
    shared = docs.sparkSession.sparkContext.broadcast(cutter)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["part", "n"])

        for batch in batches:
            for value in batch.column(0):
                seen.update(shared.value.words(value.as_py() or ""))
                if len(seen) >= WORDS_AT_ONCE:
                    yield rows()
                    seen.clear()
        yield rows()

    @F.pandas_udf("long")
    def tokens(words):
        return words.map(shared.value.tokens)

    words = docs.select(docs[text]).mapInArrow(count, "part string, n long").groupBy("part").agg(F.sum("n").alias("n"))
    return words.withColumn("n_tokens", tokens("part"))


def count_tokens(
    docs: DataFrame, tokenizer: str, keep: Sequence[str], text: str = "text", most_frequent: int = MOST_FREQUENT
) -> DataFrame:
    """The columns `keep` of `docs` and `n_tokens` (long), as the tokenizer itself counts the text.

    `tokenizer` is the JSON of a byte-level tokenizer. Special tokens written in a text count as
    one token each; none are added. A null or empty text has 0 tokens. Repeated rows are all
    counted. A column `n_tokens` in `keep` is replaced.
    """
    cutter = WordCutter(tokenizer)
    table = stored(word_tokens(docs, cutter, text))
    frequent = frequent_parts(table, most_frequent)
    context = docs.sparkSession.sparkContext
    shared, known = context.broadcast(cutter), context.broadcast(dict(zip(frequent["part"], frequent["n_tokens"].tolist())))
    keep = [c for c in keep if c.lower() != "n_tokens"]
    rows = docs.select(*keep, docs[text].alias("text to count"))
    added = StructType.fromDDL("n_tokens long, `rare parts` array<struct<part: string, times: long>>")
    schema = StructType(rows.schema.fields[:-1] + added.fields)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = known.value
        for batch in batches:
            totals, rest = [], []
            for value in batch.column(len(keep)):
                words = shared.value.words(value.as_py() or "")
                found = list(map(tokens.get, words))
                totals.append(sum(filter(None, found)))
                rest.append(Counter([w for w, n in zip(words, found) if n is None]))
            columns = [*batch.columns[:-1], pa.array(totals, pa.int64()), rest_array(rest, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return add_rare_parts(rows.mapInArrow(count, schema), table, ["n_tokens"])
