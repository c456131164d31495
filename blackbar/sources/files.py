"""Stored files and images read from the inbox folder itself, as the tables `doc_files` and `page_rasters`.

A copy of the inbox bucket in any folder that Spark can read gives rows with the same paths as the
bucket's own listing, so every query and job works on them.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blackbar.functions.keys import INBOX_BUCKET, INBOX_PREFIX, doc_key_from_path, unquote
from blackbar.operators.events import parse_events
from blackbar.schemas import DOC_FILES


def _inbox_path(path: Column, folder: str) -> Column:
    """The bucket path of the file at `path` (not percent-encoded) below `folder`."""
    root = re.sub(r"^/{3,}", "/", re.sub(r"^[\w+.-]+:", "", folder)).rstrip("/") + "/"
    key = F.substring(path, F.locate(root, path) + len(root), F.length(path))
    encoded = F.replace(F.replace(F.url_encode(key), F.lit("+"), F.lit("%20")), F.lit("%2F"), F.lit("/"))
    return F.concat(F.lit(INBOX_PREFIX), encoded)


def stored_files(spark: SparkSession, folder: str) -> DataFrame:
    """The files below `folder` as rows of `doc_files`; contents are read only if used.

    Spark lists no empty files (see `with_empty_files`) and none whose name begins with `_` or `.`."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.withColumn("path", _inbox_path(F.col("path"), folder))


def stored_file_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The same rows as a stream, each file once it has arrived, and again if it is replaced later."""
    reader = spark.readStream.format("binaryFile").schema(DOC_FILES).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder).withColumn("path", _inbox_path(F.col("path"), folder))


def with_empty_files(files: DataFrame, events: DataFrame) -> DataFrame:
    """`files` and the empty ones that only events tell of: objects whose latest event gives them a size of
    zero and that are not among `files`. Their time is that of the event, or else of its arrival."""
    record = F.explode("parsed.Records").alias("r")
    named = parse_events(events).where("good").select("event_id", "received_at", record).where(F.col("r.s3.bucket.name") == INBOX_BUCKET)
    at = F.coalesce(F.try_to_timestamp("r.eventTime"), "received_at")
    latest = named.groupBy(unquote(F.col("r.s3.object.key"), plus=True).alias("doc_key")).agg(
        F.max_by(F.struct(at.alias("at"), F.col("r.s3.object.size").alias("size")), F.struct(at, "received_at", "event_id")).alias("last")
    )
    known = files.select(doc_key_from_path(F.col("path")).alias("doc_key"))
    empty = latest.where("last.size = '0'").join(known, "doc_key", "left_anti")
    return files.unionByName(
        empty.select(
            _inbox_path(F.concat(F.lit("/"), "doc_key"), "/").alias("path"),
            F.col("last.at").alias("modificationTime"),
            F.lit(0).cast("long").alias("length"),
            F.lit(b"").alias("content"),
        )
    )


def stored_images(spark: SparkSession, folder: str) -> DataFrame:
    """The images below `folder` (TIFF, PNG, BMP, JPEG) as rows of `page_rasters`. Those that cannot be
    decoded have -1 as height, width and number of channels."""
    images = spark.read.format("image").option("recursiveFileLookup", "true").load(folder).select("image.*")
    return images.withColumn("origin", _inbox_path(unquote(F.col("origin"), plus=False), folder))
