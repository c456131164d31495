"""Token counts, tokenizer alignment and the Merkle manifest against plain Python versions."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from blackbar.llm import alignment, manifest, queries, token_counts
from blackbar.llm.vocabulary import default_model, default_model_bytes, default_tokenizer

# Made-up texts: odd white space, unusual letters and numbers, special strings, one long word.
ODD = [None, "", " ", "a", "  two  spaces ", "\n\n x", "▁literal", "😀 é一二\x00 ½²Ⅷ", "x" * 50_000, "it's <|endoftext|> we'll", "same text"]
ODD += ["same text", "<s> </s> <0x41>", "a\x1cb \x1c c\x85 d", "ᲉꟋ กำ", "'s's 's"]


def texts(n=150):
    rng = random.Random(5)
    return ODD + ["".join(rng.choice(" ab  cdetheing\n\t一ñ😀0123_.,'’") for _ in range(rng.randrange(90))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts())], "doc_id long, text string, rest string, n_tokens int")


@pytest.mark.parametrize("most_frequent", [3, 2_000_000])
def test_token_counts_equal_the_library(docs, most_frequent):
    library = Tokenizer.from_str(default_tokenizer())
    got = token_counts.count_tokens(docs, default_tokenizer(), ["doc_id", "rest", "n_tokens"], most_frequent=most_frequent)
    assert got.columns == ["doc_id", "rest", "n_tokens"]
    want = {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts())}
    assert {r["doc_id"]: r["n_tokens"] for r in got.collect()} == want
    assert token_counts.count_tokens(docs.limit(0), default_tokenizer(), ["doc_id"]).count() == 0


def test_words_of_usual_letters_are_those_of_the_tokenizer():
    cutter = token_counts.WordCutter(default_tokenizer())
    usual = [c for c in map(chr, range(0xD800)) if not token_counts.UNUSUAL.search(c)]
    assert len(usual) > 20_000
    for c in usual:
        text = f"a{c}1{c}!{c} {c}"
        assert token_counts.WORD.findall(text) == [text[i:j] for _, (i, j) in cutter.tokenizer.pre_tokenizer.pre_tokenize_str(text)]


def aligned(text, first, second):
    """Numbers, links and hash of one text, from the byte ranges of its tokens."""
    if not text:
        return None
    a, b = first.encode(f" {text}", add_special_tokens=False), second.encode(text)
    pieces = [b"?" if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
    sizes = [[len(t) for t in a.tokens], [len(p) for p in pieces]]  # a letter of A's tokens is a byte
    if "▁" in text:
        return None
    ends = [[sum(s[: i + 1]) for i in range(len(s))] for s in sizes]
    assert ends[0][-1] == ends[1][-1] == len(f" {text}".encode())
    spans = [[(e - n, e) for e, n in zip(*x)] for x in zip(ends, sizes)]
    links = [(x, y) for x, (s, e) in zip(a.ids, spans[0]) for y, (t, f) in zip(b, spans[1]) if s < f and t < e]
    groups, start = [], 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        inside = [",".join(str(i) for i, (s, e) in zip(ids, sp) if start <= s and e <= end) for ids, sp in zip((a.ids, b), spans)]
        groups.append("|".join(inside))
        start = end
    return len(a.ids), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()


@pytest.mark.parametrize("most_frequent", [3, 2_000_000])
def test_alignment_equals_all_overlaps(spark, most_frequent):
    first, second = Tokenizer.from_str(default_tokenizer()), sentencepiece.SentencePieceProcessor(model_file=default_model())
    first.encode_special_tokens = True
    some = [t if t is None else t[:2000] for t in texts()]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(some)], "doc_id long, text string, same int")
    found = {i: aligned(t, first, second) for i, t in enumerate(some)}
    count = Counter(link for x in found.values() if x for link in x[3])
    highest: dict[int, int] = {}
    for (_, b), n in count.items():
        highest[b] = max(n, highest.get(b, 0))
    want = {i: (0, 0, 0, 0, 0, 0, "") for i in found}
    for i, x in found.items():
        if x:
            links = x[3]
            best = sum(count[link] == highest[link[1]] for link in links)
            want[i] = (*x[:3], len(links), best, sum(count[link] for link in links), x[4])
    got = alignment.align_tokenizers(docs, default_tokenizer(), default_model_bytes(), ["doc_id"], most_frequent=most_frequent)
    assert {r["doc_id"]: tuple(r)[1:] for r in got.collect()} == want
    none = alignment.align_tokenizers(docs.limit(0), default_tokenizer(), default_model_bytes(), ["doc_id", "same"])
    assert none.count() == 0 and none.columns[:2] == ["doc_id", "same"]


def test_long_words_are_not_all_remembered():
    aligner = alignment.Aligner(default_tokenizer(), default_model_bytes())
    words = ["ab" * 50_000 + str(i) for i in range(20)]  # made up
    for w in words:
        aligner.of([w])
    assert sum(map(len, [*aligner.known, *aligner.older])) < sum(map(len, words)) * 0.7


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes):
    """The root, and for each node those beside its path, as (before, after) level by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            run = i // 8 * 8
            path.append(("".join(nodes[run:i]), "".join(nodes[i + 1 : run + 8])))
        nodes, at = [sha("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)], [i // 8 for i in at]
    return nodes[0], paths


def test_manifest_equals_a_plain_tree(spark):
    rng = random.Random(7)
    sizes = {None: 1, "de": 9, "en": 1100, "é": 64, "": 2}  # 1100 leaves need more than one array
    leaves = {g: {rng.choice([i, -i, i * 2**40]): sha(f"{g}{i}") for i in range(n)} for g, n in sizes.items()}
    rows = [(g, i, leaf, sha("changed") if i % 3 == 1 else leaf) for g, ids in leaves.items() for i, leaf in ids.items()]
    repeated = rows[5]
    df = spark.createDataFrame([*rows, repeated, ("en", None, "0", "0")], "group string, doc_id long, leaf string, claimed string")
    got = manifest.merkle_manifest(df).collect()
    groups = sorted(leaves, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([leaves[g][i] for i in sorted(leaves[g])]) for g in groups}
    root, above = tree([trees[g][0] for g in groups])
    want = {}
    for g, upper in zip(groups, above):
        for i, path in zip(sorted(leaves[g]), trees[g][1]):
            want[g, i] = trees[g][0], root, sha("".join(a + b for a, b in path + upper)), path + upper
    assert len(got) == len(rows) + 2
    for r in got:
        if r["doc_id"] is None:
            assert (r["leaf"], r["root"], r["verified"]) == ("0", None, False)
            continue
        subroot, top, proof, path = want[r["group"], r["doc_id"]]
        node = r["claimed"]
        for a, b in path:
            node = sha(a + node + b)
        assert (r["subroot"], r["root"], r["proof_sha256"], r["folded_root"]) == (subroot, top, proof, node)
        assert r["verified"] == (r["claimed"] == r["leaf"])


def test_manifest_of_different_documents_with_one_id(spark):
    rows = [("g", 1, leaf, leaf) for leaf in "cab"] + [("g", 2, "d", "x")]
    schema = "group string, doc_id long, leaf string, claimed string"
    got = {r["leaf"]: r for r in manifest.merkle_manifest(spark.createDataFrame(rows, schema)).collect()}
    root = sha(sha("abc") + "d")
    assert {r["root"] for r in got.values()} == {root}
    assert [k for k in "abcd" if got[k]["verified"]] == ["a", "b", "c"]
    assert got["b"]["proof_sha256"] == sha("acd")
    assert manifest.merkle_manifest(spark.createDataFrame([], schema)).count() == 0


def test_registered_token_queries(spark, tmp_path):
    rows = [(i, t, None if i % 4 == 0 else "en", "s", None if t is None else len(t)) for i, t in enumerate(texts(20))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(os.path.join(tmp_path, "documents.parquet"))
    counts = {r["doc_id"]: r for r in queries.document_token_counts(spark, str(tmp_path)).collect()}
    assert all(counts[i]["n_bytes"] == len((t or "").encode()) for i, t, *_ in rows)
    assert all(r["over_limit"] == (r["n_tokens"] > 1024) for r in counts.values()) and any(r["over_limit"] for r in counts.values())
    proofs = {r["doc_id"]: r for r in queries.dataset_manifest(spark, str(tmp_path)).collect()}
    for i, text, lang, source, n in rows:
        fields = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, source, lang, n, text)]
        assert proofs[i]["leaf"] == sha("".join(fields)) and proofs[i]["verified"]  # no text has A-Z
