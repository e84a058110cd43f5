"""Message streams read from files arriving in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.operators.events import attribute_event_ms, parse_game_events

# A message as delivered by the bus: id, publish time, one log line and string attributes.
GAME_MESSAGE_SCHEMA = "message_id bigint, publish_time timestamp, value string, attributes map<string,string>"

BID_CALL_SCHEMA = "auction_id bigint, seq bigint, buyer_id string, price int, time int"


def read_message_stream(
    spark: SparkSession,
    source: str,
    schema: str = GAME_MESSAGE_SCHEMA,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Files under ``source`` as a stream, with a declared schema, oldest files first."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(source)


def with_event_time(messages: DataFrame, attribute: str = "timestamp_ms") -> DataFrame:
    """``message_id, value, event_time`` with event time from the message attribute.

    Messages whose attribute is missing or not a 64-bit epoch-ms integer are
    dropped and counted as ``no_event_time`` in the query's observed metrics
    (metric set ``event_time_attribute``).
    """
    ms = attribute_event_ms(F.col("attributes"), attribute)
    staged = messages.select("message_id", "value", F.timestamp_millis(ms).alias("event_time"))
    staged = staged.observe("event_time_attribute", F.count_if(F.col("event_time").isNull()).alias("no_event_time"))
    return staged.where(F.col("event_time").isNotNull())


def parsed_game_stream(messages: DataFrame) -> DataFrame:
    """Valid typed events of a message stream; event time comes from the attribute.

    Lines are parsed exactly as in batch. Dropped lines are counted in the
    observed metric set ``parse_counts`` (``lines``, ``valid``, ``dropped``).
    """
    return parse_game_events(
        messages, carry=("message_id", "publish_time"), event_time_from="attribute", observation="parse_counts"
    )
