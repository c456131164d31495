"""Object-created events: parse, explode records, decode keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from blackbar.functions.keys import unquote
from blackbar.schemas import EVENT_VALUE

_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record", "allowSingleQuotes": "false"}


def parse_events(events: DataFrame) -> DataFrame:
    """Add `parsed` (the event JSON under a declared schema) and `good`, true when the
    value is JSON with at least one record. Values that are null, not JSON, or carry
    no record are the dead-letter events."""
    # Read as the only element of an array: text or a second value after the event is an error.
    values = F.from_json(F.concat(F.lit("["), "value", F.lit("]")), ArrayType(EVENT_VALUE), _JSON_OPTIONS)
    parsed = F.when(F.size(values) == 1, F.get(values, F.lit(0)))
    return events.withColumn("parsed", parsed).withColumn(
        "good",
        F.col("value").isNotNull()
        & F.col("parsed").isNotNull()
        & F.col("parsed._corrupt_record").isNull()
        & (F.coalesce(F.size("parsed.Records"), F.lit(0)) > 0),
    )


def event_records(events: DataFrame) -> DataFrame:
    """One row per record of every parseable event:
    event_id, received_at, rec_no, bucket, raw_key, key (decoded like unquote_plus),
    event_time (UTC timestamp or null)."""
    good = parse_events(events).where("good")
    return good.select(
        "event_id",
        "received_at",
        F.posexplode("parsed.Records").alias("rec_no", "r"),
    ).select(
        "event_id",
        "received_at",
        F.col("rec_no").cast("int").alias("rec_no"),
        F.col("r.s3.bucket.name").alias("bucket"),
        F.col("r.s3.object.key").alias("raw_key"),
        unquote(F.col("r.s3.object.key"), plus=True).alias("key"),
        F.try_to_timestamp(F.col("r.eventTime")).alias("event_time"),
    )


def named_keys(records: Column) -> Column:
    """Distinct (bucket, decoded key) structs of an event's Records array."""
    return F.array_distinct(
        F.transform(
            records,
            lambda r: F.struct(
                r["s3"]["bucket"]["name"].alias("bucket"), unquote(r["s3"]["object"]["key"], plus=True).alias("key")
            ),
        )
    )


def event_keys(events: DataFrame) -> DataFrame:
    """One row per distinct (bucket, decoded key) that each parseable event names:
    event_id, received_at, bucket, key. A key named by several records of one event
    counts once for that event; the distinct is taken inside the event row, so a
    stream needs no state for it."""
    good = parse_events(events).where("good")
    return good.select("event_id", "received_at", F.explode(named_keys(F.col("parsed.Records"))).alias("p")).select(
        "event_id", "received_at", "p.bucket", "p.key"
    )


def event_items(events: DataFrame, with_detail: bool = False) -> DataFrame:
    """Work items of an event batch: one row per distinct (bucket, key) of each
    parseable event (bad_id null), and one row per event that cannot be parsed
    (bucket and key null, bad_id its event_id). With `with_detail`, a bad event's
    item also carries its value (or 'null value') as `detail`.

    Every item comes from one pass over the events, so a consumer that needs both
    keys and bad events reads and parses them once."""
    parsed = parse_events(events)
    item = "struct<bucket:string,key:string,bad_id:bigint,detail:string>"
    named = F.transform(
        named_keys(F.col("parsed.Records")),
        lambda p: F.struct(
            p["bucket"].alias("bucket"),
            p["key"].alias("key"),
            F.lit(None).cast("long").alias("bad_id"),
            F.lit(None).cast("string").alias("detail"),
        ),
    )
    bad = F.array(
        F.struct(
            F.lit(None).cast("string").alias("bucket"),
            F.lit(None).cast("string").alias("key"),
            F.col("event_id").cast("long").alias("bad_id"),
            F.coalesce("value", F.lit("null value")).alias("detail"),
        )
    )
    items = F.when(F.col("good"), named.cast(f"array<{item}>")).otherwise(bad.cast(f"array<{item}>"))
    cols = ["i.bucket", "i.key", "i.bad_id"] + (["i.detail"] if with_detail else [])
    return parsed.select(F.explode(items).alias("i")).select(*cols)


def event_key_counts(events: DataFrame) -> DataFrame:
    """Per distinct (bucket, decoded key), and one row for events naming no key:
    n_events and n_records of the events whose first named key it is (so each event
    and each of its records is counted exactly once over all rows), from one pass
    over the events with map-side partial aggregation."""
    parsed = parse_events(events)
    keys = F.when(F.col("good"), named_keys(F.col("parsed.Records")))
    n_rec = F.when(F.col("good"), F.size("parsed.Records")).otherwise(F.lit(0))
    rows = parsed.select(n_rec.alias("n_rec"), F.posexplode_outer(keys).alias("pos", "p"))
    first = F.coalesce(F.col("pos"), F.lit(0)) == 0
    return rows.groupBy(F.col("p.bucket").alias("bucket"), F.col("p.key").alias("key")).agg(
        F.count(F.when(first, F.lit(1))).alias("n_events"),
        F.coalesce(F.sum(F.when(first, F.col("n_rec"))), F.lit(0)).alias("n_records"),
    )


def bad_events(events: DataFrame) -> DataFrame:
    """Events that cannot be processed: event_id, received_at, value."""
    return parse_events(events).where(~F.col("good")).select("event_id", "received_at", "value")


def latest_event_per_key(records: DataFrame) -> DataFrame:
    """One row per (bucket, key): its latest event by received_at (ties: larger
    event_id) and n_events, the number of event rows naming it.

    Two aggregations instead of a window: the first removes a key repeated inside
    one event (shuffled on bucket, key and event_id, so a hot key spreads); the
    second combines map-side, so a key named by a large share of all events still
    reaches its reducer as one partial row per task.
    """
    per_event = records.groupBy("bucket", "key", "event_id").agg(F.max("received_at").alias("received_at"))
    latest = F.max(F.struct("received_at", "event_id"))
    return per_event.groupBy("bucket", "key").agg(
        latest["event_id"].alias("event_id"),
        latest["received_at"].alias("received_at"),
        F.count(F.lit(1)).alias("n_events"),
    )
