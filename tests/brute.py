"""Brute-force Python versions of the queries, read straight from the parquet
files, used as test oracles. They follow the written rules one row at a time with
Python's `re`, `urllib.parse` and `json`, the semantics the library reproduces."""

from __future__ import annotations

import json
import os
import re
from urllib.parse import unquote, unquote_plus

import pyarrow.parquet as pq

from blackbar.functions.patterns import FORM, PREFIXED

PATTERNS = {"prefixed": PREFIXED, "form": FORM}
INBOX = "s3://scan-inbox/"
OUTPUTS = "s3://scan-redacted/documents/"


def table(base: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(base, f"{name}.parquet")).to_pylist()


def current_pages(base: str) -> dict[tuple, dict]:
    best: dict[tuple, dict] = {}
    for r in table(base, "ocr_pages"):
        k = (r["doc_key"], r["page_no"])
        if k not in best or r["ocr_at"] > best[k]["ocr_at"]:
            best[k] = r
    return best


def words(page: dict) -> list[dict]:
    return [b for b in (page["Blocks"] or []) if b["BlockType"] == "WORD"]


def spans(page: dict) -> list[tuple[int, int, int, str | None]]:
    """(pos, start, length, text) per word."""
    out, start = [], 0
    for i, w in enumerate(words(page)):
        n = len(w["Text"] or "")
        out.append((i, start, n, w["Text"]))
        start += n + 1
    return out


def page_text(page: dict) -> str:
    return " ".join((w["Text"] or "") for w in words(page))


def matches(pattern: str, text: str | None) -> list[tuple[int, int, str]]:
    if text is None:
        return []
    return [(m.start(), m.end(), m.group()) for m in re.finditer(PATTERNS.get(pattern, pattern), text)]


def begin_word(sp, b):
    for pos, s, n, _ in sp:
        if s <= b < s + n:
            return pos, s, n
    return None


def overlap_words(sp, b, e):
    return [(pos, s, n) for pos, s, n, _ in sp if s < e and s + n > b]


def valid_documents(base: str) -> dict[str, list[dict]]:
    """Current pages in order of every stored PDF that can be processed."""
    pages: dict[str, list[dict]] = {}
    for (key, _), p in sorted(current_pages(base).items(), key=lambda x: x[0]):
        pages.setdefault(key, []).append(p)
    keys = {doc_key_of_path(f["path"]) for f in table(base, "doc_files") if f["content"][:5] == b"%PDF-"}
    return {k: pages[k] for k in keys if k.lower().endswith(".pdf") and k in pages}


def current_entities(base: str) -> dict[tuple, list[dict]]:
    best: dict[tuple, dict] = {}
    for r in table(base, "pii_entities"):
        k = (r["doc_key"], r["page_no"])
        if r["lang"] == "en" and (k not in best or r["detected_at"] > best[k]["detected_at"]):
            best[k] = r
    return {k: r["Entities"] or [] for k, r in best.items()}


def output_times(base: str, nonempty: bool = False) -> dict[str, object]:
    """When the object of each name under documents/ was last written."""
    out: dict = {}
    for r in table(base, "output_files"):
        path = unquote(r["path"])
        if path.startswith(OUTPUTS) and (r["length"] > 0 or not nonempty):
            key = path[len(OUTPUTS):]
            out[key] = max(out.get(key, r["modificationTime"]), r["modificationTime"])
    return out


def doc_key_of_path(path: str) -> str:
    return unquote(path[len(INBOX):] if path.startswith(INBOX) else path)


def event_records(base: str) -> list[dict]:
    out = []
    for r in table(base, "object_events"):
        v = r["value"]
        if v is None:
            continue
        try:
            parsed = json.loads(v)
        except ValueError:
            continue
        recs = parsed.get("Records") if isinstance(parsed, dict) else None
        if not isinstance(recs, list):
            continue
        for i, rec in enumerate(recs):
            raw = rec["s3"]["object"]["key"]
            out.append(
                {
                    "event_id": r["event_id"],
                    "received_at": r["received_at"],
                    "rec_no": i,
                    "bucket": rec["s3"]["bucket"]["name"],
                    "raw_key": raw,
                    "key": unquote_plus(raw),
                    "eventTime": rec.get("eventTime"),
                }
            )
    return out
