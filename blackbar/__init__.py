"""blackbar: find and redact US Social Security Numbers in scanned documents at scale.

The library works on tables rather than single documents: OCR responses per page,
object-created events, stored files, decoded page rasters and external entity-detector
responses. Every step is a Spark DataFrame transformation, so a batch of millions of
pages runs as one distributed plan and the same functions serve Structured Streaming.

Layout:
    sources/     readers with declared schemas for every input table
    functions/   column-level building blocks (SSN patterns, match offsets, key decoding)
    operators/   page, entity, event and file operators built from those columns
    plans/       the named queries and batch jobs
    streaming/   the redactor as a checkpointed stream
    sinks/       writers for redacted output, sidecars, alerts, status and dead letter
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
