"""Document-level queries of the PDF redactor: roll-ups, flags, sidecars, alerts,
validity, status, dead letter and run totals.

Pages are reduced to one row of facts each (in parallel, keyed by page); documents
are then grouped with map-side partial aggregation, so a document with a large
share of all pages reaches its reducer as one partial row per task. Per-document
arrays and JSON bodies are assembled range by range of page numbers (see
`operators.sequence`), never by sorting a whole document in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blackbar.functions.keys import INBOX_BUCKET, folder, is_pdf_name
from blackbar.functions.patterns import FORM_SSN, PREFIXED_SSN
from blackbar.functions.regex import MASK_CHAR, running_sum, with_matches
from blackbar.operators.detect import entity_list
from blackbar.operators.entities import current_entities
from blackbar.operators.events import event_items, event_key_counts, event_records
from blackbar.operators.files import INVALID_PDF, files_with_keys, page_counts, pdf_validity, valid_pdf_keys
from blackbar.operators.pages import PAGE_KEY, current_pages
from blackbar.operators.sequence import attach_to_pages, ordered_collect, ordered_concat
from blackbar.operators.spans import distinct_words, masked_text, with_each, with_touched
from blackbar.plans import common
from blackbar.session import job_dir, stored
from blackbar.sinks import ALERT_PREFIX, new_run, publish_alerts, write_objects
from blackbar.sources import read_table

PROCESSED_MESSAGE = "PDF processed successfully"
MISSING_FILE = "Input PDF not found"
_JSON = {"ignoreNullFields": "false"}


def page_facts(spark: SparkSession, base: str, boxes: bool = False, docs: DataFrame | None = None) -> DataFrame:
    """Current pages (of the documents `docs`, if given) with prefixed matches `m`, touched words
    `t` and per-page counts: n_entities, n_boxes (distinct begin words), n_boxes_overlap, text_page."""
    df = with_matches(common.deliveries(spark, base, boxes, docs), "text", PREFIXED_SSN, "m")
    df = with_touched(df, "m", "t")
    return current_pages(
        df.withColumn("n_entities", F.size("m").cast("int"))
        .withColumn("n_boxes", F.size(distinct_words("t", "begin_word")).cast("int"))
        .withColumn("n_boxes_overlap", F.size(distinct_words("t", "overlap")).cast("int"))
        .withColumn("text_page", F.col("text") != "")
    )


def _valid_keys(spark: SparkSession, base: str, counts: DataFrame) -> DataFrame:
    """Valid PDF keys given doc-level page counts (doc_key, n_pages, and any other
    per-document columns, which are carried along)."""
    return valid_pdf_keys(read_table(spark, base, "doc_files"), counts)


def document_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Pages of each document in page order with per-page prefixed-SSN counts."""
    p = common.matched_pages(spark, base)
    per_page = p.select("doc_key", "page_no", F.size("m_prefixed").cast("int").alias("entity_counts"))
    rolled = ordered_collect(per_page, "doc_key", "page_no", ["page_no", "entity_counts"])
    return rolled.select("doc_key", F.col("n").alias("n_pages"), F.col("page_no").alias("page_nos"), "entity_counts")


def document_flags(spark: SparkSession, base: str, threshold: float = 0.9) -> DataFrame:
    """Per document, the SSN flag each redactor variant would set: the external
    detector's (any score, and above the threshold) and both regex detectors'."""
    p = common.matched_pages(spark, base, (PREFIXED_SSN, FORM_SSN))
    regex = p.groupBy("doc_key").agg(
        F.bool_or(F.size("m_prefixed") > 0).alias("regex_prefixed"),
        F.bool_or(F.size("m_form") > 0).alias("regex_form"),
    )
    ents = current_entities(read_table(spark, base, "pii_entities"))
    e = F.coalesce(F.col("Entities"), F.array().cast(ents.schema["Entities"].dataType))
    ml = ents.groupBy("doc_key").agg(
        F.bool_or(F.exists(e, lambda x: F.contains(x["Type"], F.lit("SSN")))).alias("ml_any"),
        F.bool_or(F.exists(e, lambda x: (x["Type"] == "SSN") & (x["Score"] > F.lit(threshold)))).alias("ml_redacted"),
    )
    return regex.join(ml, "doc_key", "left").select(
        "doc_key",
        F.coalesce("ml_any", F.lit(False)).alias("ml_any"),
        F.coalesce("ml_redacted", F.lit(False)).alias("ml_redacted"),
        "regex_prefixed",
        "regex_form",
    )


def _doc_totals(facts: DataFrame) -> DataFrame:
    return facts.groupBy("doc_key").agg(
        F.count(F.lit(1)).cast("int").alias("n_pages"),
        F.sum(F.col("text_page").cast("int")).cast("int").alias("n_text_pages"),
        F.sum("n_entities").cast("int").alias("n_entities"),
        F.sum("n_boxes").cast("int").alias("n_boxes"),
        F.sum("n_boxes_overlap").cast("int").alias("n_boxes_overlap"),
    )


def redaction_report(spark: SparkSession, base: str) -> DataFrame:
    """Per valid PDF: pages, text pages, prefixed matches, and the words blacked
    out under begin-word and overlap coverage."""
    totals = _doc_totals(page_facts(spark, base))
    return _valid_keys(spark, base, totals).select(
        "doc_key",
        "n_pages",
        "n_text_pages",
        "n_entities",
        F.col("n_boxes").alias("n_boxes_begin"),
        F.col("n_boxes_overlap").alias("n_boxes_overlap"),
    )


def pii_exposure_by_folder(spark: SparkSession, base: str) -> DataFrame:
    """Valid PDFs and those with SSN findings, by top folder and month stored."""
    p = common.matched_pages(spark, base, (PREFIXED_SSN, FORM_SSN))
    flagged = p.groupBy("doc_key").agg(
        F.bool_or((F.size("m_prefixed") + F.size("m_form")) > 0).alias("flagged"),
        F.count(F.lit(1)).cast("int").alias("n_pages"),
    )
    valid = valid_pdf_keys(read_table(spark, base, "doc_files"), flagged)
    return (
        valid.groupBy(folder(F.col("doc_key")).alias("folder"), F.date_format("modificationTime", "yyyy-MM").alias("month"))
        .agg(F.count(F.lit(1)).alias("n_docs"), F.sum(F.col("flagged").cast("long")).alias("n_flagged"))
    )


def exposed_after_redaction(spark: SparkSession, base: str, threshold: float = 0.9) -> DataFrame:
    """Per valid PDF: the SSNs on its pages (n_ssns) and those with a digit that stays readable
    after the regex redactor has blacked out its words (n_exposed).

    SSNs are the matches of both patterns and the external detector's SSN entities above
    `threshold`; those sharing a character are one. They are merged in one walk over the
    page's spans in order of their begin."""
    p = with_matches(with_matches(common.deliveries(spark, base), "text", PREFIXED_SSN, "m"), "text", FORM_SSN, "m_form")
    p = with_touched(p, "m", "t").withColumn("hidden", F.transform(distinct_words("t", "begin_word"), lambda w: w["pos"]))
    found = F.transform(F.concat("m", "m_form"), lambda m: F.struct(m["begin"].alias("begin"), m["end"].alias("end")))
    p = current_pages(p.withColumns({"found": found, "visible": masked_text(F.col("hidden"))}))
    ents = current_entities(read_table(spark, base, "pii_entities"))
    placed = F.filter("Entities", lambda e: e["BeginOffset"].isNotNull() & e["EndOffset"].isNotNull())
    sure = F.filter(placed, lambda e: (e["Type"] == "SSN") & (e["Score"] > F.lit(threshold)))
    named = F.transform(sure, lambda e: F.struct(e["BeginOffset"].alias("begin"), e["EndOffset"].alias("end")))
    j = p.select(*PAGE_KEY, "found", "visible").join(ents.select(*PAGE_KEY, named.alias("named")), PAGE_KEY, "left")
    cut = F.transform(
        F.concat("found", F.coalesce("named", F.array().cast("array<struct<begin:int,end:int>>"))),
        lambda s: F.struct(
            F.greatest(s["begin"], F.lit(0)).alias("begin"), F.least(s["end"], F.length("visible")).alias("end")
        ),
    )
    spans = F.array_sort(F.filter(cut, lambda s: s["begin"] < s["end"]))

    def closed(acc: Column) -> tuple[Column, Column]:
        """Totals once the current SSN is complete; before the first there is none."""
        text = F.substring(F.col("visible"), acc["begin"] + 1, acc["end"] - acc["begin"])
        return acc["n"] + (acc["end"] > 0).cast("int"), acc["exposed"] + text.rlike(r"\p{Nd}").cast("int")

    def state(begin: Column, end: Column, n: Column, exposed: Column) -> Column:
        return F.struct(begin.alias("begin"), end.alias("end"), n.alias("n"), exposed.alias("exposed"))

    def step(acc: Column, s: Column) -> Column:
        joined = state(acc["begin"], F.greatest(acc["end"], s["end"]), acc["n"], acc["exposed"])
        return F.when(s["begin"] < acc["end"], joined).otherwise(state(s["begin"], s["end"], *closed(acc)))

    zero = F.lit(0)
    totals = F.aggregate(spans, state(zero, zero, zero, zero), step, lambda acc: state(zero, zero, *closed(acc)))
    per_doc = j.withColumn("x", totals).groupBy("doc_key").agg(
        F.count(F.lit(1)).alias("n_pages"), F.sum("x.n").alias("n_ssns"), F.sum("x.exposed").alias("n_exposed")
    )
    return _valid_keys(spark, base, per_doc).select("doc_key", "n_ssns", "n_exposed")


def _sidecar(spark: SparkSession, base: str, page_json: DataFrame, suffix: str, out_dir: str) -> DataFrame:
    """Per valid PDF, its page JSON elements joined in page order into one array, also written page by
    page to a file below `out_dir` under its sidecar key. The pages are computed once."""
    pages = stored(page_json)
    counts = pages.groupBy("doc_key").agg(
        F.count(F.lit(1)).cast("int").alias("n_pages"), F.min("page_no").alias("first_page"), F.max("page_no").alias("last_page")
    )
    sidecar_key = F.concat(F.lit("documents/"), "doc_key", F.lit(suffix)).alias("sidecar_key")
    valid = stored(_valid_keys(spark, base, counts).select("doc_key", sidecar_key, "n_pages", "first_page", "last_page"))
    opening = F.when(F.col("page_no") == F.col("first_page"), "[").otherwise(",")
    closing = F.when(F.col("page_no") == F.col("last_page"), "]").otherwise("")
    parts = attach_to_pages(pages, valid, keys=pages)
    parts = parts.select(F.col("sidecar_key").alias("object_key"), F.col("page_no").alias("part_no"), F.concat(opening, "j", closing).alias("text"))
    write_objects(parts.repartition("object_key").sortWithinPartitions("object_key", "part_no"), out_dir)
    bodies = ordered_concat(pages, "doc_key", "page_no", "j", ",")
    return valid.join(bodies, "doc_key").select("doc_key", "sidecar_key", "n_pages", F.concat(F.lit("["), "joined", F.lit("]")).alias("body"))


def pii_sidecar(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Per valid PDF, the JSON list of per-page prefixed-detector responses, also written as a file."""
    p = common.matched_pages(spark, base)
    page_json = p.select(*PAGE_KEY, F.to_json(F.struct(entity_list("m_prefixed", with_text=False).alias("Entities")), _JSON).alias("j"))
    return _sidecar(spark, base, page_json, "_pii.json", out_dir or job_dir(spark, "pii-sidecar", base))


def _blocks_or_empty(blocks: Column, dtype) -> Column:
    return F.coalesce(blocks, F.array().cast(dtype))


def ocr_sidecar(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Per valid PDF, the JSON list of its pages' OCR responses, unredacted, also written as a file."""
    p = current_pages(common.ocr(spark, base, boxes=True))
    dtype = p.schema["Blocks"].dataType
    page_json = p.select(
        *PAGE_KEY, F.to_json(F.struct(_blocks_or_empty(F.col("Blocks"), dtype).alias("Blocks")), _JSON).alias("j")
    )
    return _sidecar(spark, base, page_json, "_textract.json", out_dir or job_dir(spark, "ocr-sidecar", base))


def masked_blocks(df: DataFrame, covered_col: str) -> Column:
    """Blocks with the text of covered words masked (U+2588 per code point), and the
    same code points masked in the LINE blocks holding them; all blocks keep their place.

    Words are numbered in block order among WORD blocks. A LINE's text is its words joined by
    spaces, so a line stands where the page text spells it in whole words: at or after the end of the line
    before it, or else anywhere. It takes the masked page text at that place. A line that the
    page text does not spell is masked whole if it holds the text of a covered word."""
    blocks = F.coalesce(F.col("Blocks"), F.array().cast(df.schema["Blocks"].dataType))
    covered = F.col(covered_col)
    words = F.filter(blocks, lambda b: b["BlockType"] == "WORD")

    def mask_word(pair: Column, i: Column) -> Column:
        text = F.coalesce(pair["x"]["Text"], F.lit(""))
        return F.when(F.array_contains(pair["v"], i), F.repeat(F.lit(MASK_CHAR), F.length(text))).otherwise(text)

    masked_words = F.transform(with_each(words, covered), mask_word)
    hidden = F.transform(with_each(covered, words), lambda p: F.get(p["v"], p["x"])["Text"])
    word_numbers = running_sum(F.transform(blocks, lambda b: F.when(b["BlockType"] == "WORD", 1).otherwise(0)))
    lines = F.transform(blocks, lambda b: F.when(b["BlockType"] == "LINE", b["Text"]))
    places = F.zip_with(word_numbers, line_starts(lines, F.col("text")), lambda w, s: F.struct(w.alias("word"), s.alias("start")))
    placed = F.zip_with(blocks, places, lambda b, p: F.struct(b.alias("b"), p["word"].alias("word"), p["start"].alias("start")))
    page = F.struct(F.filter(hidden, lambda t: t != "").alias("hidden"), masked_words.alias("words"), F.array_join(masked_words, " ").alias("mt"))

    def mask_block(pair: Column) -> Column:
        b, start, page = pair["x"]["b"], pair["x"]["start"], pair["v"]
        length = F.length(b["Text"])
        line = F.when(start > 0, F.substring(page["mt"], start, length)).when(
            F.exists(page["hidden"], lambda t: F.contains(b["Text"], t)), F.repeat(F.lit(MASK_CHAR), length)
        )
        text = F.when(b["BlockType"] == "WORD", F.get(page["words"], pair["x"]["word"] - 1)).when(b["BlockType"] == "LINE", line)
        return b.withField("Text", F.when(b["Text"].isNotNull(), F.coalesce(text, b["Text"])))

    return F.when(F.size(covered) > 0, F.transform(with_each(placed, page), mask_block)).otherwise(blocks)


def line_starts(lines: Column, text: Column) -> Column:
    """For each of `lines` the place (from 1) at which `text` spells it in whole words, or 0.

    Lines are looked for in order, each from the end of the one before, and those not found there from
    the beginning. Nulls have no place."""

    def step(acc: Column, pair: Column) -> Column:
        line = F.concat(F.lit(" "), pair["x"], F.lit(" "))
        ahead = F.position(line, pair["v"], acc["next"])
        at = F.coalesce(F.when(ahead > 0, ahead).otherwise(F.position(line, pair["v"], F.lit(1))), F.lit(0))
        after = F.when(at > 0, at + F.length(pair["x"]) + 1).otherwise(acc["next"])
        return F.struct(after.alias("next"), F.concat(acc["starts"], F.array(at)).alias("starts"))

    first = F.struct(F.lit(1).alias("next"), F.array().cast("array<int>").alias("starts"))
    return F.aggregate(with_each(lines, F.concat(F.lit(" "), text, F.lit(" "))), first, step, lambda acc: acc["starts"])


def ocr_sidecar_masked(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """OCR sidecar with every word overlapping a prefixed SSN match masked, in its
    WORD block and in the LINE block that holds it; also written as a file."""
    df = page_facts(spark, base, boxes=True)
    df = df.withColumn("covered", F.transform(distinct_words("t", "overlap"), lambda w: w["pos"]))
    page_json = df.select(*PAGE_KEY, F.to_json(F.struct(masked_blocks(df, "covered").alias("Blocks")), _JSON).alias("j"))
    out_dir = out_dir or job_dir(spark, "ocr-sidecar-masked", base)
    return _sidecar(spark, base, page_json, "_textract.json", out_dir).drop("n_pages")


def alerts(spark: SparkSession, base: str, out_dir: str | None = None, publish=None) -> DataFrame:
    """Publish one alert per valid PDF whose pages hold a prefixed SSN match; `publish` may replace the
    alerts table. Failures are recorded and do not end the run."""
    p = common.matched_pages(spark, base)
    hits = p.groupBy("doc_key").agg(F.sum(F.size("m_prefixed")).alias("n"), F.count(F.lit(1)).cast("int").alias("n_pages"))
    valid = valid_pdf_keys(read_table(spark, base, "doc_files"), hits)
    return publish_alerts(valid.where("n > 0"), ALERT_PREFIX, out_dir or job_dir(spark, "alerts", base), new_run(), publish)


def validity_gate(spark: SparkSession, base: str) -> DataFrame:
    """Whether each stored .pdf file is a processable PDF, with the reason if not."""
    v = pdf_validity(read_table(spark, base, "doc_files"), page_counts(common.page_keys(spark, base)))
    return v.select("path", "doc_key", "n_pages", "valid", "reason")


def pdf_event_keys(records: DataFrame) -> DataFrame:
    """Distinct decoded keys of inbox records naming a .pdf (any case)."""
    return (
        records.where((F.col("bucket") == INBOX_BUCKET) & is_pdf_name(F.col("key")))
        .select(F.col("key").alias("doc_key"))
        .distinct()
    )


def file_facts(files: DataFrame) -> DataFrame:
    """One row per document key of the stored files: length and whether the content
    has the PDF signature (content itself is read in the scan, never shuffled)."""
    return files_with_keys(files).groupBy("doc_key").agg(
        F.max("length").alias("length"),
        F.bool_or(F.col("magic") == "pdf").alias("is_pdf"),
        F.max("modificationTime").alias("stored_at"),
    )


def outcomes_of(keys: DataFrame, file_rows: DataFrame, totals: DataFrame) -> DataFrame:
    """For every requested PDF key: doc_key, n_pages, valid and reason, where reason
    is 'missing' (no file), 'empty' (zero bytes), the invalid-PDF message (bad
    signature or no current page) or null when valid. `file_rows` is `file_facts`;
    the other columns of `keys` and the per-document `totals` are carried along, so callers
    never join the page side a second time."""
    j = keys.join(file_rows.select("doc_key", "length", "is_pdf"), "doc_key", "left").join(totals, "doc_key", "left")
    n_pages = F.coalesce(F.col("n_pages"), F.lit(0)).cast("int")
    reason = (
        F.when(F.col("length").isNull(), F.lit("missing"))
        .when(F.col("length") == 0, F.lit("empty"))
        .when(~F.col("is_pdf") | (n_pages < 1), F.lit(INVALID_PDF))
    )
    extra = [c for c in [*keys.columns, *totals.columns] if c not in ("doc_key", "n_pages")]
    return j.select("doc_key", n_pages.alias("n_pages"), reason.isNull().alias("valid"), reason.alias("reason"), *extra)


def key_outcomes(keys: DataFrame, files: DataFrame, totals: DataFrame) -> DataFrame:
    """`outcomes_of` over the stored files table."""
    return outcomes_of(keys, file_facts(files), totals)


def status_rows(spark: SparkSession, base: str) -> DataFrame:
    """One status row per requested PDF key, with output and sidecar keys."""
    records = event_records(read_table(spark, base, "object_events"))
    out = key_outcomes(pdf_event_keys(records), read_table(spark, base, "doc_files"), page_counts(common.page_keys(spark, base)))
    key = F.col("doc_key")
    ok_body = F.to_json(
        F.struct(
            F.lit(PROCESSED_MESSAGE).alias("message"),
            F.concat(F.lit("documents/"), key).alias("output_key"),
            F.concat(F.lit("documents/"), key, F.lit("_pii.json")).alias("pii_detection_results"),
            F.concat(F.lit("documents/"), key, F.lit("_textract.json")).alias("ocr_results"),
        )
    )
    error = F.when(F.col("reason") == "missing", F.lit(MISSING_FILE)).otherwise(F.lit(INVALID_PDF))
    bad_body = F.to_json(F.struct(error.alias("message")))
    return out.select(
        "doc_key",
        F.when(F.col("valid"), 200).otherwise(500).cast("int").alias("status_code"),
        F.when(F.col("valid"), ok_body).otherwise(bad_body).alias("body"),
    )


def spread_key(key: Column, *row: str) -> Column:
    """`key`, or for rows without one a value that no document key equals. A left join
    then spreads those rows over all tasks instead of sending them to one."""
    return F.coalesce(key, F.concat(F.lit("\u0000"), F.xxhash64(*row).cast("string")))


def dead_letter_rows(events: DataFrame, file_rows: DataFrame, counts: DataFrame) -> DataFrame:
    """Dead-letter rows of a batch of events: unparseable events, PDF keys that
    cannot be processed (missing, empty or invalid), and keys of other buckets.

    The events are parsed once into work items (see `event_items`); inbox PDF keys
    meet the per-document file facts and page counts in one left join, and the first
    matching reason of each item is kept."""
    items = event_items(events, with_detail=True).distinct()
    inbox = F.col("bucket") == INBOX_BUCKET
    pdf_key = F.when(inbox & is_pdf_name(F.col("key")), F.col("key"))
    facts = file_rows.join(counts.select("doc_key", "n_pages"), "doc_key", "left")
    j = (
        items.withColumn("doc_key", pdf_key)
        .withColumn("join_key", spread_key(F.col("doc_key"), "bad_id", "bucket", "key"))
        .join(facts.withColumnRenamed("doc_key", "join_key"), "join_key", "left")
    )
    is_bad = F.col("bad_id").isNotNull()
    n_pages = F.coalesce(F.col("n_pages"), F.lit(0))
    reason = (
        F.when(is_bad, F.lit("bad_event"))
        .when(F.col("bucket") != INBOX_BUCKET, F.lit("missing"))
        .when(F.col("doc_key").isNull(), F.lit(None).cast("string"))
        .when(F.col("length").isNull(), F.lit("missing"))
        .when(F.col("length") == 0, F.lit("empty"))
        .when(~F.col("is_pdf") | (n_pages < 1), F.lit(INVALID_PDF))
    )
    detail = (
        F.when(is_bad, F.col("detail"))
        .when(F.col("bucket") != INBOX_BUCKET, F.concat(F.lit("bucket "), F.col("bucket")))
        .otherwise(F.concat(F.lit("s3://" + INBOX_BUCKET + "/"), F.col("doc_key")))
    )
    return j.where(reason.isNotNull()).select(
        F.col("bad_id").alias("event_id"),
        F.when(~is_bad, F.coalesce(F.col("doc_key"), F.col("key"))).alias("doc_key"),
        reason.alias("reason"),
        detail.alias("detail"),
    )


def dead_letter(spark: SparkSession, base: str) -> DataFrame:
    """Events and keys that cannot be processed, with the reason."""
    return dead_letter_rows(
        read_table(spark, base, "object_events"),
        file_facts(read_table(spark, base, "doc_files")),
        page_counts(common.page_keys(spark, base)),
    )


def run_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Totals of one batch run of the PDF regex redactor.

    The events are parsed once into counts per named key (`event_key_counts`); the
    inbox PDF keys among them meet the valid documents' totals in one join, and a
    single global aggregation sums everything."""
    per_key = event_key_counts(read_table(spark, base, "object_events"))
    totals = _doc_totals(page_facts(spark, base))
    processed = _valid_keys(spark, base, totals).select("doc_key", "length", "n_pages", "n_entities", "n_boxes")
    pdf_key = F.when((F.col("bucket") == INBOX_BUCKET) & is_pdf_name(F.col("key")), F.col("key"))
    # a key named in two buckets has two rows; only its inbox row can match a document
    keyed = per_key.withColumn("join_key", spread_key(pdf_key, "bucket", "key"))
    j = keyed.join(processed.withColumnRenamed("doc_key", "join_key"), "join_key", "left")

    def total(c: str) -> Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("long")

    return j.agg(
        total("n_events").alias("n_events"),
        total("n_records").alias("n_records"),
        F.count_distinct("key").alias("n_keys"),
        F.count(F.when(F.col("length").isNotNull(), F.lit(1))).alias("n_valid"),
        total("length").alias("input_bytes"),
        total("n_pages").alias("n_pages"),
        total("n_entities").alias("n_entities"),
        total("n_boxes").alias("n_boxes"),
    )
