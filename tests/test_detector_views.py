"""Per-page and per-document detector views against brute-force Python: regex hits
from Python's `re` on page texts built one page at a time, external entities read
straight from the parquet rows."""

from __future__ import annotations

import pytest

from blackbar.plans import documents, entity_queries
from blackbar.functions.regex import MASK_CHAR
from tests import brute
from tests.conftest import dataset


def current_entities(base: str) -> dict[tuple, list[dict]]:
    best: dict[tuple, dict] = {}
    for r in brute.table(base, "pii_entities"):
        if r["lang"] != "en":
            continue
        k = (r["doc_key"], r["page_no"])
        if k not in best or r["detected_at"] > best[k]["detected_at"]:
            best[k] = r
    return {k: (r["Entities"] or []) for k, r in best.items()}


def _valid_pdf_files(base: str, pages: dict) -> dict[str, dict]:
    with_pages = {k[0] for k in pages}
    out = {}
    for f in brute.table(base, "doc_files"):
        k = brute.doc_key_of_path(f["path"])
        if k.lower().endswith(".pdf") and f["content"].startswith(b"%PDF-") and k in with_pages:
            out[k] = f
    return out


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_entity_orphans_equals_python(spark, name):
    base = dataset(name)
    pages = brute.current_pages(base)
    want = []
    for k, ents in current_entities(base).items():
        if k not in pages:
            want.append((k[0], k[1], None, "no_page"))
            continue
        n = len(brute.page_text(pages[k]))
        for i, e in enumerate(ents):
            b, en = e["BeginOffset"], e["EndOffset"]
            if b < 0 or en < b or en > n:
                want.append((k[0], k[1], i, "out_of_range"))
    got = [tuple(r) for r in entity_queries.entity_orphans(spark, base).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_document_flags_equal_python(spark, name):
    base = dataset(name)
    pages = brute.current_pages(base)
    ents = current_entities(base)
    want: dict[str, list[bool]] = {}
    for k, p in pages.items():
        text = brute.page_text(p)
        flags = want.setdefault(k[0], [False, False, False, False])
        flags[2] |= bool(brute.matches("prefixed", text))
        flags[3] |= bool(brute.matches("form", text))
    for (dk, _), es in ents.items():
        if dk in want:
            want[dk][0] |= any("SSN" in (e["Type"] or "") for e in es)
            want[dk][1] |= any(e["Type"] == "SSN" and e["Score"] > 0.9 for e in es)
    got = {
        r["doc_key"]: [r["ml_any"], r["ml_redacted"], r["regex_prefixed"], r["regex_form"]]
        for r in documents.document_flags(spark, base).collect()
    }
    assert got == want


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_pii_exposure_by_folder_equals_python(spark, name):
    base = dataset(name)
    pages = brute.current_pages(base)
    valid = _valid_pdf_files(base, pages)
    flagged = {
        dk
        for (dk, _), p in pages.items()
        if brute.matches("prefixed", brute.page_text(p)) or brute.matches("form", brute.page_text(p))
    }
    want: dict[tuple, list[int]] = {}
    for dk, f in valid.items():
        g = want.setdefault((dk.split("/", 1)[0], f["modificationTime"].strftime("%Y-%m")), [0, 0])
        g[0] += 1
        g[1] += dk in flagged
    got = {(r["folder"], r["month"]): [r["n_docs"], r["n_flagged"]] for r in documents.pii_exposure_by_folder(spark, base).collect()}
    assert got == want


def _masked(text: str | None) -> tuple[int, str | None]:
    if text is None:
        return 0, None
    hits = brute.matches("form", text)
    chars = list(text)
    for b, e, _ in hits:
        chars[b:e] = MASK_CHAR * (e - b)
    return len(hits), "".join(chars)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_detector_gaps_equal_python(spark, name):
    base = dataset(name)
    answered = {(r["doc_key"], r["page_no"]) for r in brute.table(base, "pii_entities") if r["lang"] == "en"}
    want = {
        k: (len(brute.words(p)), p["ocr_at"])
        for k, p in brute.current_pages(base).items()
        if any(w["Text"] for w in brute.words(p)) and k not in answered
    }
    got = {(r["doc_key"], r["page_no"]): (r["n_words"], r["ocr_at"]) for r in entity_queries.detector_gaps(spark, base).collect()}
    assert set(got) == set(want)
    assert all(got[k][0] == want[k][0] for k in want)
