"""Queries over external entity-detector responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blackbar.operators.entities import current_entities, explode_entities
from blackbar.operators.pages import PAGE_KEY, current_pages, page_class
from blackbar.plans import common
from blackbar.sources import read_table

THRESHOLDS = [round(0.50 + 0.05 * i, 2) for i in range(10)]


def _entities(spark: SparkSession, base: str) -> DataFrame:
    return explode_entities(current_entities(read_table(spark, base, "pii_entities")))


def entity_scan(spark: SparkSession, base: str) -> DataFrame:
    """One row per entity of the current English response of every page."""
    return _entities(spark, base)


def entity_filter(
    spark: SparkSession, base: str, threshold: float = 0.9, types: tuple[str, ...] = ("SSN",)
) -> DataFrame:
    """Entities scoring strictly above `threshold` with a type in `types`."""
    e = _entities(spark, base)
    return e.where((F.col("score") > F.lit(threshold)) & F.col("type").isin(*types)).select(
        *PAGE_KEY, "ent_no", "begin", "end", "score"
    )


def entity_type_profile(spark: SparkSession, base: str) -> DataFrame:
    """Entity counts, pages and score statistics per type."""
    e = _entities(spark, base)
    return e.groupBy("type").agg(
        F.count(F.lit(1)).alias("n_entities"),
        F.count_distinct("doc_key", "page_no").alias("n_pages"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        F.avg("score").alias("avg_score"),
        F.sum((F.col("score") == F.lit(0.9)).cast("long")).alias("n_at_09"),
    ).select("type", "n_entities", "n_pages", "min_score", "max_score", "avg_score",
             F.coalesce("n_at_09", F.lit(0)).cast("long").alias("n_at_09"))


def threshold_sweep(spark: SparkSession, base: str, thresholds: list[float] | None = None) -> DataFrame:
    """SSN entities that would be redacted at each threshold, with their pages and
    documents. Each entity is paired with the thresholds below its score (at most
    ten rows per entity), so the counts are one grouped aggregation."""
    ts = thresholds or THRESHOLDS
    e = _entities(spark, base).where(F.col("type") == "SSN").select(*PAGE_KEY, "score")
    grid = F.array(*[F.lit(float(t)) for t in ts])
    paired = e.select(*PAGE_KEY, F.explode(F.filter(grid, lambda t: F.col("score") > t)).alias("threshold"))
    counts = paired.groupBy("threshold").agg(
        F.count(F.lit(1)).alias("n_entities"),
        F.count_distinct("doc_key", "page_no").alias("n_pages"),
        F.count_distinct("doc_key").alias("n_docs"),
    )
    all_t = e.sparkSession.range(1).select(F.explode(grid).alias("threshold"))
    return all_t.join(counts, "threshold", "left").select(
        "threshold",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("n_entities", "n_pages", "n_docs")],
    )


def entity_orphans(spark: SparkSession, base: str) -> DataFrame:
    """Current entities that point to no current page, or past the page text.

    One left join of current entities to page lengths; each joined row yields its
    issues as an array (one 'no_page' row, or an 'out_of_range' row per bad entity),
    exploded once, so both sides are read and shuffled a single time."""
    ents = current_entities(read_table(spark, base, "pii_entities")).select(*PAGE_KEY, "Entities")
    pages = current_pages(common.deliveries(spark, base).withColumn("n_chars", F.length("text"))).select(*PAGE_KEY, "n_chars")
    joined = ents.join(pages, PAGE_KEY, "left")
    n_chars = F.col("n_chars")

    def issue(e, i):
        b, en = e["BeginOffset"], e["EndOffset"]
        bad = (b < 0) | (en < b) | (en > n_chars)
        return F.struct(i.cast("int").alias("ent_no"), F.when(bad, F.lit("out_of_range")).alias("issue"))

    out_of_range = F.filter(F.transform("Entities", issue), lambda x: x["issue"].isNotNull())
    no_page = F.array(F.struct(F.lit(None).cast("int").alias("ent_no"), F.lit("no_page").alias("issue")))
    issues = F.when(n_chars.isNull(), no_page).otherwise(out_of_range)
    return joined.select(*PAGE_KEY, F.explode(issues).alias("x")).select(*PAGE_KEY, "x.ent_no", "x.issue")


def breach_notice_list(spark: SparkSession, base: str, threshold: float = 0.9) -> DataFrame:
    """Every SSN that the external detector found with a score above `threshold`, with the
    nearest person name on its page: whom to notify after a leak. `gap` counts the characters
    between the two; entities that are empty or leave the page text are ignored."""
    ents = current_entities(read_table(spark, base, "pii_entities"))
    is_ssn = lambda e: (e["Type"] == "SSN") & (e["Score"] > F.lit(threshold))
    texts = common.pages(spark, base).select(*PAGE_KEY, "text")
    j = ents.where(F.exists("Entities", is_ssn)).join(texts, PAGE_KEY).withColumn("n_chars", F.length("text"))
    placed = F.transform(
        "Entities",
        lambda e, i: F.struct(i.alias("ent_no"), e["BeginOffset"].alias("begin"), e["EndOffset"].alias("end"), e["Type"], e["Score"]),
    )
    inside = lambda e: (e["begin"] >= 0) & (e["end"] > e["begin"]) & (e["end"] <= F.col("n_chars"))
    found = j.withColumn("found", F.filter(placed, inside)).select(
        *PAGE_KEY, "text", F.filter("found", lambda e: e["Type"] == "NAME").alias("names"), F.explode(F.filter("found", is_ssn)).alias("e")
    )
    begin, end = F.col("e.begin"), F.col("e.end")
    near = F.array_min(
        F.transform(
            "names", lambda n: F.struct(F.greatest(n["begin"] - end, begin - n["end"], F.lit(0)).alias("gap"), n["begin"], n["end"])
        )
    )
    name = F.col("near")
    return found.withColumn("near", near).select(
        *PAGE_KEY,
        F.col("e.ent_no").alias("ent_no"),
        begin.alias("begin"),
        end.alias("end"),
        F.substring(F.col("text"), name["begin"] + 1, name["end"] - name["begin"]).alias("person"),
        name["gap"].alias("gap"),
    )


# Reference SQL (DuckDB, tables as views under their names), used by the tests.

CURRENT_ENTITIES_SQL = """
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY doc_key, page_no ORDER BY detected_at DESC) AS rn
    FROM pii_entities WHERE lang = 'en'
  ) WHERE rn = 1
), ents AS (
  SELECT doc_key, page_no, CAST(i - 1 AS INTEGER) AS ent_no, Entities[i].BeginOffset AS "begin",
         Entities[i].EndOffset AS "end", Entities[i].Score AS score, Entities[i].Type AS type
  FROM (SELECT doc_key, page_no, Entities, unnest(range(1, coalesce(len(Entities), 0) + 1)) AS i FROM cur)
)"""

ENTITY_SCAN_SQL = CURRENT_ENTITIES_SQL + """
SELECT doc_key, page_no, ent_no, "begin", "end", score, type FROM ents
"""

ENTITY_FILTER_SQL = CURRENT_ENTITIES_SQL + """
SELECT doc_key, page_no, ent_no, "begin", "end", score FROM ents
WHERE score > CAST(0.9 AS DOUBLE) AND type = 'SSN'
"""

ENTITY_TYPE_PROFILE_SQL = CURRENT_ENTITIES_SQL + """
SELECT type, count(*) AS n_entities, count(DISTINCT (doc_key, page_no)) AS n_pages,
       min(score) AS min_score, max(score) AS max_score, avg(score) AS avg_score,
       count(*) FILTER (WHERE score = CAST(0.9 AS DOUBLE)) AS n_at_09
FROM ents GROUP BY type
"""

THRESHOLD_SWEEP_SQL = CURRENT_ENTITIES_SQL + """, t AS (
  SELECT round(0.5 + 0.05 * i, 2)::DOUBLE AS threshold FROM range(0, 10) r(i)
)
SELECT t.threshold,
       count(e.doc_key) AS n_entities,
       count(DISTINCT (e.doc_key, e.page_no)) FILTER (WHERE e.doc_key IS NOT NULL) AS n_pages,
       count(DISTINCT e.doc_key) AS n_docs
FROM t LEFT JOIN ents e ON e.type = 'SSN' AND e.score > t.threshold
GROUP BY t.threshold
"""


def detector_gaps(spark: SparkSession, base: str, lang: str = "en") -> DataFrame:
    """Current pages with word text that have no external-detector response sent
    with `lang`.

    The detector-fed redactor gives such a page no entities, so it would be released
    without redaction; these pages are the ones to send to the detector again. Only
    the existence of a response matters, so responses are reduced to distinct page
    keys (two columns, map-side) and joined to the pages on the page key, which
    spreads a large document over every task."""
    answered = read_table(spark, base, "pii_entities").where(F.col("lang") == lang).select(*PAGE_KEY).distinct()
    sized = common.deliveries(spark, base).withColumns(
        {"page_class": page_class(F.col("Blocks")), "n_words": F.size("words").cast("int")}
    )
    pages = current_pages(sized).where("page_class = 'text'")
    return pages.join(answered, PAGE_KEY, "left_anti").select(*PAGE_KEY, "n_words", "ocr_at")
