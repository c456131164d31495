"""The training-data operations applied to a folder of tables, with production parameters.

Each function takes (spark, folder) and works on the whole table. Held-out rows, a fifth
chosen by a checksum of the id, are never learned from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blackbar.llm import alignment, graph_index, language, line_dedup, manifest, max_score, mixing, pieces, quality, sharding, simhash, token_counts, url_filter
from blackbar.llm.vocabulary import default_model, default_model_bytes, default_tokenizer, read_vocabulary
from blackbar.sources import read_table

SHARDS = [f"shard-{i:04d}" for i in range(256)]

# Host with its subdomains, start of the path, and what happens to the URLs below it.
URL_RULES = """
    SELECT * FROM VALUES
        ('net', '/', 'block'),
        ('example.net', '/en/', 'allow'),
        ('example.com', '/de/', 'block'),
        ('org', '/fr/', 'allow')
    AS rules(host, path, action)
"""


def held_out(doc_id: str = "doc_id") -> Column:
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, by its id: doc_id, slot, shard."""
    docs = read_table(spark, folder, "documents").select("doc_id")
    return sharding.place(docs, ["doc_id"], SHARDS)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document's text, learned from the documents not held out."""
    docs = read_table(spark, folder, "documents")
    model = language.fit_languages(docs.where(~held_out()), read_vocabulary(default_model()))
    found = language.with_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every web page may be used, by the list of URL rules."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    judged = url_filter.judge_urls(pages, spark.sql(URL_RULES))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of sources weighted 5 : 2 : 1 takes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The piece ids of every document, and whether they decode to its text."""
    docs = read_table(spark, folder, "documents")
    return pieces.encode_texts(docs, read_vocabulary(default_model()), keep=["doc_id"], check=True)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that every document is good text, learned from the labels not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels")
    model = quality.fit_quality(docs, labels.where(~held_out()))
    score = docs.select("doc_id", held_out().alias("held_out"), model.score(docs["text"]).alias("score"))
    return score.withColumn("predicted", (F.col("score") >= quality.ACCEPTED).cast("int"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near duplicates it is in."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return simhash.near_duplicates(docs, shingle=3, max_distance=3)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the passages of 50 words or more that an earlier one has."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.without_repeated_passages(docs, min_words=50)


def best_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 rows with the largest integer inner product for every 50th embedding, exactly."""
    vectors = read_table(spark, folder, "embeddings")
    return max_score.top_products(vectors, F.col("vec_id") % 50 == 0, k=5)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest rows found for every 20th embedding by the graph index."""
    index, shards = graph_index.build_index(read_table(spark, folder, "embeddings"))
    return graph_index.search_index(index, shards, F.col("vec_id") % 20 == 0, k=20)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The size of every document in bytes and tokens, and whether it exceeds a context of 1024 tokens."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    docs = docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    counted = token_counts.count_tokens(docs, default_tokenizer(), keep=["doc_id", "n_bytes"])
    return counted.withColumn("over_limit", F.col("n_tokens") > 1024)


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level tokenizer and of a piece model align in every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return alignment.align_tokenizers(docs, default_tokenizer(), default_model_bytes(), keep=["doc_id"])


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The Merkle proof of every document, tried on a copy in which a third of the texts is lower-cased."""
    docs = read_table(spark, folder, "documents")
    lower = F.translate("text", url_filter.UPPER, url_filter.LOWER)
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, lower).otherwise(F.col("text"))
    leaves = docs.select(
        F.col("lang").alias("group"),
        "doc_id",
        manifest.digest(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]).alias("leaf"),
        manifest.digest(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars")], changed).alias("claimed"),
    )
    return manifest.merkle_manifest(leaves).select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified")
