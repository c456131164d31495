"""Declared schemas of every input and of the nested values inside them.

Schemas are never inferred: a reader that infers would change types as data drifts,
and JSON inference needs a pass over all the data.
"""

from __future__ import annotations

from pyspark.sql import types as T

BOUNDING_BOX = T.StructType(
    [
        T.StructField("Left", T.DoubleType()),
        T.StructField("Top", T.DoubleType()),
        T.StructField("Width", T.DoubleType()),
        T.StructField("Height", T.DoubleType()),
    ]
)

BLOCK = T.StructType(
    [
        T.StructField("BlockType", T.StringType()),
        T.StructField("Text", T.StringType()),
        T.StructField("Geometry", T.StructType([T.StructField("BoundingBox", BOUNDING_BOX)])),
    ]
)

ENTITY = T.StructType(
    [
        T.StructField("BeginOffset", T.IntegerType()),
        T.StructField("EndOffset", T.IntegerType()),
        T.StructField("Score", T.DoubleType()),
        T.StructField("Type", T.StringType()),
        T.StructField("Text", T.StringType()),
    ]
)

OCR_PAGES = T.StructType(
    [
        T.StructField("doc_key", T.StringType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("ocr_at", T.TimestampType()),
        T.StructField("Blocks", T.ArrayType(BLOCK)),
    ]
)

# The same table without word boxes, which make up most of its bytes; for queries that
# only need the text.
OCR_TEXTS = T.StructType(
    [f for f in OCR_PAGES.fields if f.name != "Blocks"]
    + [T.StructField("Blocks", T.ArrayType(T.StructType([f for f in BLOCK.fields if f.name != "Geometry"])))]
)

PII_ENTITIES = T.StructType(
    [
        T.StructField("doc_key", T.StringType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("lang", T.StringType()),
        T.StructField("detected_at", T.TimestampType()),
        T.StructField("Entities", T.ArrayType(ENTITY)),
    ]
)

OBJECT_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

# The binary-file listing, as Spark's binaryFile source produces it.
DOC_FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

OUTPUT_FILES = T.StructType([f for f in DOC_FILES.fields if f.name != "content"])

# Decoded images, flattened from Spark's image source struct.
PAGE_RASTERS = T.StructType(
    [
        T.StructField("origin", T.StringType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("nChannels", T.IntegerType()),
        T.StructField("mode", T.IntegerType()),
        T.StructField("data", T.BinaryType()),
    ]
)

SQL_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("statement", T.StringType()),
        T.StructField("caller", T.StringType()),
    ]
)

DOCUMENTS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]
)

WEB_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("html", T.StringType()),
    ]
)

CONVERSATIONS = T.StructType(
    [
        T.StructField("conv_id", T.LongType()),
        T.StructField("turn", T.LongType()),
        T.StructField("role", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)

# The object-created notification carried in object_events.value. `_corrupt_record`
# receives values that are not JSON, so they can be routed to the dead letter.
EVENT_RECORD = T.StructType(
    [
        T.StructField("eventName", T.StringType()),
        T.StructField("eventTime", T.StringType()),
        T.StructField(
            "s3",
            T.StructType(
                [
                    T.StructField("bucket", T.StructType([T.StructField("name", T.StringType())])),
                    T.StructField(
                        "object",
                        T.StructType(
                            [
                                T.StructField("key", T.StringType()),
                                T.StructField("size", T.StringType()),  # any JSON value, so that an odd size does not spoil the event
                                T.StructField("sequencer", T.StringType()),
                            ]
                        ),
                    ),
                ]
            ),
        ),
    ]
)

EVENT_VALUE = T.StructType(
    [
        T.StructField("Records", T.ArrayType(EVENT_RECORD)),
        T.StructField("_corrupt_record", T.StringType()),
    ]
)

TABLES = {
    "ocr_pages": OCR_PAGES,
    "pii_entities": PII_ENTITIES,
    "object_events": OBJECT_EVENTS,
    "doc_files": DOC_FILES,
    "output_files": OUTPUT_FILES,
    "page_rasters": PAGE_RASTERS,
    "sql_requests": SQL_REQUESTS,
    "documents": DOCUMENTS,
    "pages": WEB_PAGES,
    "conversations": CONVERSATIONS,
}
