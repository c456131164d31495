"""Language, quality, pieces, line and near-duplicate operators on small made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
import sentencepiece
import xxhash

from blackbar.llm import language, line_dedup, pieces, quality, simhash
from blackbar.llm.vocabulary import default_model, read_vocabulary


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(default_model())


def documents(spark, texts, extra=", text2 string"):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string" + extra)


ODD = [None, "", " ", "a", "  two  spaces ", "\n\n", "▁literal", "😀 é一二\x00", "x" * 5000, "same text here", "same text here"]


def test_pieces_equal_the_library_and_decode(spark, vocabulary):
    library = sentencepiece.SentencePieceProcessor(model_file=default_model())
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choice(" ab cdetheing\n\t一ñ😀0123_.,") for _ in range(rng.randrange(80))) for _ in range(300)]
    coded = pieces.encode_texts(documents(spark, texts), vocabulary, ["doc_id", "text"], check=True)
    for r in pieces.with_text(coded, vocabulary, to="again").collect():
        assert r["ids"] == (None if r["text"] is None else library.encode(r["text"]))
        assert r["again"] == (r["text"] and r["text"].replace("▁", " "))
        assert r["round_trip"] == (None if r["text"] is None else "▁" not in r["text"])


def test_ids_are_committed_before_the_text_ends(vocabulary):
    codec = pieces.PieceCodec(vocabulary)
    parts = list(codec.committed("▁" + "thea" * 500))
    library = sentencepiece.SentencePieceProcessor(model_file=default_model())
    assert len(parts) > 5
    assert [i for part in parts for i in part] == library.encode("thea" * 500)


def test_forward_sums_all_segmentations():
    names, chance = ["▁", "a", "b", "ab", "▁a"], np.array([[0.2], [0.2], [0.1], [0.3], [0.1], [0.1]])
    scorer = language.WordScorer(names, chance)
    want = 0.2 * 0.3 + 0.2 * 0.2 * 0.1 + 0.1 * 0.1
    assert np.allclose(np.exp(scorer.forward(["ab", "c"]))[:, 0], [want, 0.2 * 0.1])
    longer = scorer.forward(["ab" * 3000])  # would underflow without rescaling
    assert np.isfinite(longer).all()


def test_languages(spark, vocabulary):
    words = {"en": "the house and this water with people", "de": "das haus und dieses wasser mit leuten"}
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(words[lang].split(), k=12)), lang) for i, lang in enumerate(["en", "de"] * 40)]
    model = language.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), vocabulary)
    asked = documents(spark, [None, "", "123 ! ½ ² Ⅷ", "This house", "Dieses Haus"])
    found = language.with_language(asked, model).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in found] == ["und", "und", "und", "en", "de"]
    assert all(0 <= r["score"] <= 1 for r in found)
    nothing = language.fit_languages(spark.createDataFrame([], "doc_id long, text string, lang string"), vocabulary)
    assert {r["lang_pred"] for r in language.with_language(asked, nothing).collect()} == {"und"}


def test_quality(spark):
    rng = random.Random(3)
    good = [" ".join(rng.choices("river stone walks under morning light gently".split(), k=60)) for _ in range(60)]
    bad = [" ".join(w + "$$%%" for w in rng.choices("BUY NOW CHEAP DEAL".split(), k=60)) for _ in range(60)]
    docs = documents(spark, [t for pair in zip(good, bad) for t in pair] + ODD)
    labels = spark.createDataFrame([(i, (i + 1) % 2) for i in range(80)], "doc_id long, quality int")
    model = quality.fit_quality(docs, labels)
    scores = [r["s"] for r in docs.orderBy("doc_id").select(model.score(docs["text"]).alias("s")).collect()]
    assert all(0 <= s <= 1 for s in scores)
    assert min(scores[80:120:2]) > max(scores[81:120:2])
    blank = quality.fit_quality(docs, labels.limit(0))
    assert {r["s"] for r in docs.select(blank.score(docs["text"]).alias("s")).collect()} == {0.5}


def test_quality_scores_keep_the_balance_of_the_labels_in_a_sample(spark):
    rng = random.Random(8)  # texts that say nothing about their label: each score is the share of good ones
    docs = documents(spark, [" ".join(rng.choices([f"w{i}" for i in range(500)], k=40)) for _ in range(2100)])
    labels = spark.createDataFrame([(i, int(i % 7 > 0)) for i in range(2100)], "doc_id long, quality int")
    for per_class in (150, 4000):
        model = quality.fit_quality(docs, labels, per_class)
        mean = docs.select(model.score(docs["text"]).alias("s")).toPandas()["s"].mean()
        assert abs(mean - 6 / 7) < 0.05


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(4)
    base = [" ".join(rng.choices([f"w{i}" for i in range(300)], k=200)) for _ in range(40)]
    texts = base + [t.replace(" w7 ", " W7  ", 1) for t in base[:20]] + [t + " end" for t in base[:20]] + ODD

    def bits(text):
        words = (text or "").lower().encode().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    marks = [bits(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, m in enumerate(marks) if (m ^ n).bit_count() <= 3) for n in marks]
    found = simhash.near_duplicates(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r["fingerprint"] for r in found] == [f"{m:016x}" for m in marks]
    assert [r["component_id"] for r in found] == group
    assert simhash.near_duplicates(documents(spark, texts).limit(0)).isEmpty()


def test_fingerprints_count_every_shingle_of_a_long_text():
    def bits(words, shingle):
        runs = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
        hashes = np.array([xxhash.xxh64_intdigest(r, 42) for r in runs], dtype=np.uint64)
        return sum(1 << b for b in range(64) if 2 * int((hashes >> np.uint64(b) & np.uint64(1)).sum()) > len(runs))

    for words in (["same"] * 140_000, ["a", "b", "c", "d"] * 20_000, ["a", "b"], ["a"]):
        for shingle in (1, 3, 4):
            assert simhash.fingerprint("\n".join(words).upper(), shingle) == bits(words, shingle)


def test_fingerprint_of_one_word_is_its_hash():
    words = [f"w{i}" for i in range(2000)]
    hashes = [xxhash.xxh64_intdigest(w, 42) for w in words]
    assert any(h % 256 == 0 for h in hashes) and any(h < 1 << 56 for h in hashes)  # zero bytes at either end count too
    assert [simhash.fingerprint(w) for w in words] == hashes
    assert [simhash.fingerprint(t) for t in (None, "", " \n\t")] == [0, 0, 0]


def test_one_row_of_each_group_stays_though_ids_repeat(spark):
    rng = random.Random(9)
    a, b, c = (" ".join(rng.choices([f"w{i}" for i in range(300)], k=200)) for _ in range(3))
    rows = [(1, a), (2, a), (2, b), (3, c), (3, c), (4, c), (None, a)]
    found = simhash.one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(1, a), (2, b), (3, c), (None, a)], key=str)


def test_fingerprints_dealt_to_many_shards_keep_their_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_ROWS", 300)
    rng = np.random.default_rng(7)
    points = rng.integers(0, 1 << 63, 2000, dtype=np.uint64)
    points = np.unique(np.concatenate([points, points[:500] ^ np.uint64(1 << 40 | 1), points[:200] ^ np.uint64(1 << 9)]))
    rows = spark.createDataFrame([(int(p),) for p in points], "bits long")
    links = simhash._links(rows, 3)
    assert links.selectExpr("a > b AND bit_count(a ^ b) <= 6 AS right").distinct().collect() == [(True,)]
    first = simhash.linked(points, 3)
    want = {(int(p), int(points[f])) for p, f in zip(points, first) if points[f] != p}
    assert set(map(tuple, simhash.smallest_reachable(links).collect())) == want


def test_lone_fingerprints_are_set_aside_before_linking():
    rng = np.random.default_rng(6)
    lone = rng.integers(0, 1 << 63, 2000, dtype=np.uint64)
    alike = np.uint64(1 << 62) + rng.integers(0, 1 << 16, 300, dtype=np.uint64)  # differ in the last 16 bits only
    points = np.unique(np.concatenate([lone, lone[:100] ^ np.uint64(1 << 50 | 1 << 20 | 1), alike]))
    for near in (0, 1, 3, 6):
        close = (np.bitwise_count(points[:, None] ^ points[None, :]) <= near).sum(axis=1) > 1
        found = simhash._may_link(points, near)
        assert found[close].all()
        if near <= 3:  # longer pieces, which only the crowd has in common with many
            crowded = points >> np.uint64(16) == np.uint64(1 << 46)
            assert (found == close)[~crowded].all()


def test_trees_find_all_links():
    rng = np.random.default_rng(5)
    points = rng.integers(0, 1 << 63, 3000, dtype=np.uint64)
    points = np.unique(np.concatenate([points, points[:900] ^ np.uint64(5), points[:300] ^ np.uint64(1 << 40)]))
    found = simhash.linked(points, 3)
    want = np.arange(len(points))
    for _ in range(4):
        want = np.array([want[np.bitwise_count(points ^ p) <= 3].min() for p in points])
    assert (found == want).all()


def test_repeated_passages_go_from_later_documents(spark):
    rng = random.Random(6)
    line = lambda n: " ".join(f"v{rng.randrange(10**6)}" for _ in range(n))
    passage, own = [line(30), "short", line(25)], [line(40) for _ in range(8)]
    texts = [
        "\n".join([own[0], *passage, own[1]]),
        "\n".join([own[2], *passage, own[3]]),
        "short\n" + own[4],  # a short shared line stays
        "\n".join([*passage[::-1], own[5]]),  # in another order: no common block of 50 words
        "\n".join([passage[0], "", passage[1], passage[2]]),
        *ODD,
    ]
    found = [r for r in line_dedup.without_repeated_passages(documents(spark, texts)).orderBy("doc_id").collect()]
    want = [texts[0], own[2] + "\n" + own[3], texts[2], texts[3], "", *ODD]
    assert [r["text"] for r in found] == want
    assert [r["removed_lines"] for r in found][:5] == [0, 3, 0, 0, 3]


def test_passage_goes_though_each_of_its_lines_is_in_another_document_before(spark):
    a, b = (" ".join(f"{c}{i}" for i in range(30)) for c in "ab")
    texts = [f"{a}\nfirst", f"second\n{b}", f"third\n{a}\n{b}", f"fourth\n{a}\n{b}\nend"]
    found = line_dedup.without_repeated_passages(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r["text"] for r in found] == [*texts[:3], "fourth\nend"]


def test_passage_goes_however_often_either_document_has_it(spark):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(30)) for x in "abcd")
    texts = [
        f"first\n{a}\n{b}\nand\n{a}\n{b}",
        f"second\n{a}\n{b}",
        f"third\n{a}\n{b}\nbetween\n{a}\n{b}",
        f"{c}\n{d}",
        f"fifth\n{c}\n{d}\nagain\n{c}\n{d}",
    ]
    found = line_dedup.without_repeated_passages(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r["text"] for r in found] == [texts[0], "second", "third\nbetween", texts[3], "fifth\nagain"]


def test_passages_go_in_whatever_order_they_stand(spark):
    p, q = ("\n".join(" ".join(f"{x}{i}" for i in range(30)) for x in pair) for pair in ("ab", "cd"))
    texts = [f"first\n{p}\nthen\n{q}", f"second\n{q}\nbefore\n{p}"]
    found = line_dedup.without_repeated_passages(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r["text"] for r in found] == [texts[0], "second\nbefore"]


def test_windows_cover_every_stretch_of_enough_words():
    rng = random.Random(7)
    for _ in range(200):
        words = [rng.choice([1, 3, 10, 24, 49, 50, 80]) for _ in range(rng.randrange(1, 12))]
        start = rng.randrange(len(words))
        block = range(start, rng.randrange(start, len(words)) + 1)
        rows = lambda places: [{"hash": i, "places": [i], "words": words[i]} for i in places]
        whole, part = line_dedup.window_places(rows(range(len(words)))), line_dedup.window_places(rows(block))
        covered = {i for w in whole.keys() & part.keys() for places in part[w] for i in places}
        assert covered == (set(block) if sum(words[i] for i in block) >= 50 else set())


def common_lines(here, there):
    """Places of all lines here in a stretch of 50 words or more that is there too."""
    gone = set()
    for i in range(len(here)):
        for j in range(len(there)):
            n = 0
            while i + n < len(here) and j + n < len(there) and here[i + n] == there[j + n]:
                n += 1
            if sum(len(line.split()) for line in here[i : i + n]) >= 50:
                gone.update(range(i, i + n))
    return gone


def test_repeated_passages_equal_all_common_stretches(spark):
    """Made-up documents of few different lines, so that passages repeat, overlap and change order."""
    rng = random.Random(8)
    lines = [" ".join(f"{c}{i}" for i in range(n)) for c, n in zip("abcdefgh", (3, 9, 17, 20, 26, 30, 49, 55))]
    docs = [[rng.choice(lines) for _ in range(rng.randrange(1, 14))] for _ in range(60)]
    docs += [docs[3], [*docs[4], *docs[5]], docs[6] * 40]
    found = line_dedup.without_repeated_passages(documents(spark, ["\n".join(d) for d in docs])).orderBy("doc_id").collect()
    for k, row in enumerate(found):
        gone = set().union(*(common_lines(docs[k], earlier) for earlier in docs[:k]))
        assert row["text"] == "\n".join(line for i, line in enumerate(docs[k]) if i not in gone)
