"""Regex matches with Python `re` semantics, computed by Spark's JVM regex functions.

`to_java` rewrites the escapes whose meaning differs between Python's `re` on `str`
and `java.util.regex`:

* `\\d` is any Unicode decimal digit in Python; Java's `\\d` is ASCII only.
* `\\s` in Python is `str.isspace()`: Unicode White_Space plus U+001C..U+001F.
* `\\w` is `str.isalnum()` or `_`, i.e. letters, all numbers (Nd, Nl, No) and `_`.
* `\\b` is a change between `\\w` and non-`\\w`; it is spelled out with look-arounds
  over that same class, so Java's own word-boundary rules never apply.

Offsets are in code points, as Python reports them. They are derived from the
pieces between matches (`split`) and the matches (`regexp_extract_all`), whose
`length()` counts code points; `regexp_instr` would count UTF-16 units instead.
"""

from __future__ import annotations

from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

if TYPE_CHECKING:
    from blackbar.functions.patterns import SsnPattern

_WORD_SET = r"\p{L}\p{N}_"
_WORD = "[" + _WORD_SET + "]"
_SPACE_SET = r"\p{IsWhite_Space}\x{1C}-\x{1F}"
_BOUNDARY = f"(?:(?<={_WORD})(?!{_WORD})|(?<!{_WORD})(?={_WORD}))"
_NOT_BOUNDARY = f"(?:(?<={_WORD})(?={_WORD})|(?<!{_WORD})(?!{_WORD}))"

# U+2588 FULL BLOCK, the character that replaces masked code points.
MASK_CHAR = "█"


def to_java(pattern: str) -> str:
    """Rewrite a Python `re` pattern for `java.util.regex` with the same matches."""
    out: list[str] = []
    in_class = False
    i = 0
    n = len(pattern)
    while i < n:
        c = pattern[i]
        if c == "\\" and i + 1 < n:
            e = pattern[i + 1]
            if e == "d":
                out.append(r"\p{Nd}")
            elif e == "D":
                out.append(r"\P{Nd}")
            elif e == "s":
                out.append(_SPACE_SET if in_class else "[" + _SPACE_SET + "]")
            elif e == "w":
                out.append(_WORD_SET if in_class else _WORD)
            elif e in "SW" and not in_class:
                out.append("[^" + (_SPACE_SET if e == "S" else _WORD_SET) + "]")
            elif e in "SW":
                raise ValueError(f"\\{e} inside a character class is not supported: {pattern!r}")
            elif e == "b" and not in_class:
                out.append(_BOUNDARY)
            elif e == "B" and not in_class:
                out.append(_NOT_BOUNDARY)
            else:
                out.append(pattern[i : i + 2])
            i += 2
            continue
        if c == "[" and not in_class:
            in_class = True
            out.append(c)
            i += 1
            # a leading '^' or ']' belongs to the class body
            if i < n and pattern[i] == "^":
                out.append("^")
                i += 1
            if i < n and pattern[i] == "]":
                out.append(r"\]")
                i += 1
            continue
        if c == "]" and in_class:
            in_class = False
        out.append(c)
        i += 1
    return "".join(out)


def _hits(text: Column, p: SsnPattern) -> Column:
    """All match texts, leftmost non-overlapping; empty for null text."""
    hits = F.regexp_extract_all(text, F.lit(p.java_pattern), F.lit(0))
    if p.prefilter is not None:
        hits = F.when(text.rlike(p.prefilter), hits)
    return F.coalesce(hits, F.array().cast("array<string>"))


def has_match(text: Column, p: SsnPattern) -> Column:
    """Whether `text` holds at least one match of `p`."""
    found = text.rlike(p.java_pattern)
    return found if p.prefilter is None else text.rlike(p.prefilter) & found


_STRETCH = 64  # elements summed together in `running_sum`


def _sums_from(values: Column, start: Column) -> Column:
    """Inclusive running sum from `start`. Each step copies the sums so far, so this is
    for short arrays."""
    acc0 = F.struct(start.alias("s"), F.array().cast("array<int>").alias("out"))
    return F.aggregate(
        values,
        acc0,
        lambda acc, x: F.struct(
            (acc["s"] + x).alias("s"), F.concat(acc["out"], F.array(acc["s"] + x)).alias("out")
        ),
        lambda acc: acc["out"],
    )


def running_sum(values: Column) -> Column:
    """Inclusive running sum of an int array.

    Sums run inside stretches of `_STRETCH` elements, then over the stretches' totals,
    so a text with very many matches does not copy its whole array at each of them."""

    def summed(v: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(1), F.greatest(F.size(v), F.lit(1)), F.lit(_STRETCH)), lambda i: i <= F.size(v))
        parts = F.transform(starts, lambda i: _sums_from(F.slice(v, i, _STRETCH), F.lit(0)))
        ends = F.transform(parts, lambda p: F.element_at(p, -1))
        before = F.concat(F.array(F.lit(0)), _sums_from(ends, F.lit(0)))
        return F.flatten(
            F.zip_with(parts, F.slice(before, 1, F.size(parts)), lambda p, b: F.transform(p, lambda x: x + b))
        )

    # the one-element array binds `values`, so that it is computed once
    return F.transform(F.array(values), summed)[0]


def with_matches(df: DataFrame, text_col: str, p: SsnPattern, out_col: str) -> DataFrame:
    """Add `out_col`: array<struct<begin:int,end:int,text:string>> of the matches of
    `p` in `text_col`, in begin order, with code-point offsets (end exclusive).

    The regex runs once to find the matches; only texts with a match are split to
    measure the pieces between matches, so texts without one cost a single pass.
    The end of match k is the running sum of (piece length + match length) up to k.
    """
    text = F.col(text_col)
    hits_c, ends_c = f"__{out_col}_hits", f"__{out_col}_ends"
    staged = df.withColumn(hits_c, _hits(text, p))
    hits = F.col(hits_c)
    pieces = F.transform(F.split(text, p.java_pattern, -1), lambda g: F.length(g))
    seg = F.zip_with(pieces, hits, lambda g, h: g + F.coalesce(F.length(h), F.lit(0)))
    staged = staged.withColumn(ends_c, F.when(F.size(hits) > 0, running_sum(seg)).otherwise(F.array().cast("array<int>")))
    matches = F.zip_with(
        hits,
        F.slice(F.col(ends_c), 1, F.size(hits)),
        lambda h, e: F.struct(
            (e - F.length(h)).cast("int").alias("begin"), e.cast("int").alias("end"), h.alias("text")
        ),
    )
    return staged.withColumn(out_col, matches).drop(hits_c, ends_c)


def masked_matches(text_col: str, p: SsnPattern, matches_col: str) -> Column:
    """The text with every code point inside one of its matches (as `with_matches` found
    them) replaced by U+2588, so the length is kept."""
    text, matches = F.col(text_col), F.col(matches_col)
    pieces = F.split(text, p.java_pattern, -1)
    masked = F.zip_with(
        pieces,
        matches,
        lambda g, m: F.concat(
            F.coalesce(g, F.lit("")), F.repeat(F.lit(MASK_CHAR), F.coalesce(m["end"] - m["begin"], F.lit(0)))
        ),
    )
    return F.when(F.size(matches) > 0, F.array_join(masked, "")).otherwise(text)


def with_masked(df: DataFrame, text_col: str, p: SsnPattern, out_col: str, count_col: str) -> DataFrame:
    """Add `out_col`, the masked text, and `count_col`, the number of matches. Null text
    stays null with count 0."""
    m = f"__{out_col}_m"
    found = with_matches(df, text_col, p, m)
    return found.withColumns({out_col: masked_matches(text_col, p, m), count_col: F.size(m).cast("int")}).drop(m)


def digits_ascii(s: Column) -> Column:
    """Keep the decimal digits of `s`, each mapped to its ASCII digit."""
    only = F.regexp_replace(s, r"\P{Nd}", "")
    # each Unicode decimal digit block is contiguous 0..9; map it by code point
    # through its numeric value: translate the common non-ASCII blocks explicitly.
    return F.translate(only, _DIGIT_FROM, _DIGIT_TO)


def _digit_blocks() -> tuple[str, str]:
    import unicodedata

    src: list[str] = []
    dst: list[str] = []
    for cp in range(0x80, 0x110000):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


_DIGIT_FROM, _DIGIT_TO = _digit_blocks()
