"""Station message topics: reading, decoding and quarantining payloads.

Messages have the columns of a message-queue source (``key, value, topic,
partition, offset, timestamp``). A payload is a UTF-8 JSON object with
``station_id`` (string), ``event_time`` (ISO-8601 with zone), ``seq``
(integer), ``line_length`` and the 14 channels; missing readings are ``null``
or the bare token ``NaN``.

Most payloads hold readings as numbers and are parsed straight to the types of an
observation. Those that the typed parse does not take as a whole are parsed again
with fields typed ``variant``: that parser never fails on a field's type, so each
key field's JSON type can be checked and readings sent as text are still read.
The payload is parsed as the only element of an array. The parser stops after
the first value of a text, so this is what makes it fail on anything that
follows the object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stillwater.functions.frames import rows_where
from stillwater.functions.time import iso_utc_micros
from stillwater.schema import CHANNELS, MESSAGE_SCHEMA, OBSERVATION_COLUMNS

REASON_NULL_VALUE = "null_value"
REASON_NOT_JSON = "not_json"
REASON_MISSING_FIELD = "missing_field"
REASON_BAD_FIELD = "bad_field"

ARRIVAL_COLUMNS: tuple[str, ...] = ("topic", "partition", "offset", "published_at")
DECODED_COLUMNS: tuple[str, ...] = OBSERVATION_COLUMNS + ARRIVAL_COLUMNS

_PAYLOAD_FIELDS = ("station_id", "event_time", "seq", "line_length", *CHANNELS)
_PAYLOAD_SCHEMA = f"array<struct<{', '.join(f'{f}: variant' for f in _PAYLOAD_FIELDS)}>>"
_TYPES = {"station_id": "variant", "event_time": "variant", "seq": "bigint", "line_length": "int"}
_TYPED_FIELDS = ", ".join(f"{f}: {_TYPES.get(f, 'double')}" for f in _PAYLOAD_FIELDS)
_TYPED_SCHEMA = f"struct<payload: array<struct<{_TYPED_FIELDS}>>, unread: string>"
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_ZONED_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)$"


def _json_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def _absent(v: Column) -> Column:
    return v.isNull() | F.is_variant_null(v)


def _number(v: Column) -> Column:
    return F.nanvl(v, F.lit(None).cast("double"))


def _typed_payload(text: Column) -> Column:
    """The payload's fields where each has the type that is expected, else NULL."""
    # Without a closing bracket of its own, a payload cannot end the array early.
    whole = F.when(F.is_valid_utf8(text) & ~F.contains(text, F.lit("]")), F.concat(F.lit('{"payload":['), text, F.lit(",null]}")))
    return F.from_json(whole, _TYPED_SCHEMA, {"columnNameOfCorruptRecord": "unread"})


def _variant_payload(text: Column) -> Column:
    # The parser stops where the array ends. The null behind the payload tells whether
    # that is its own end or one within the payload, which then holds more than an object.
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(",null]")), _PAYLOAD_SCHEMA)
    return F.when(F.is_valid_utf8(text) & text.rlike(r"\}\s*$"), parsed)


def _alone(elements: Column) -> Column:
    return (F.size(elements) == 2) & F.get(elements, F.lit(1)).isNull()


def _with_payload(messages: DataFrame) -> DataFrame:
    text = F.col("value").cast("string")
    df = messages.withColumn("_typed", _typed_payload(text))
    typed = F.col("_typed.unread").isNull() & _alone(F.col("_typed.payload"))
    df = df.withColumn("_t", F.when(typed, F.get("_typed.payload", F.lit(0)))).drop("_typed")
    df = df.withColumn("_all", F.when(F.col("_t").isNull(), _variant_payload(text)))
    df = df.withColumn("_p", F.when(_alone(F.col("_all")), F.get("_all", F.lit(0)))).drop("_all")
    station_id, event_time = _field("station_id"), _field("event_time")
    time_text = F.try_variant_get(event_time, "$", "string")
    time = F.when(time_text.rlike(_ZONED_TIME), F.try_to_timestamp(time_text))
    not_json = F.col("_t").isNull() & F.col("_p").isNull()
    missing = _absent(station_id) | _absent(event_time) | (F.col("_t.seq").isNull() & _absent(F.col("_p.seq")))
    bad = (
        (_json_type(station_id) != "STRING")
        | (_json_type(event_time) != "STRING")
        | (F.col("_t").isNull() & ~_json_type(F.col("_p.seq")).isin(list(_INTEGER_TYPES)))
        | time.isNull()
    )
    reason = (
        F.when(F.col("value").isNull(), F.lit(REASON_NULL_VALUE))
        .when(not_json, F.lit(REASON_NOT_JSON))
        .when(missing, F.lit(REASON_MISSING_FIELD))
        .when(bad, F.lit(REASON_BAD_FIELD))
    )
    return df.withColumn("_event_time", time).withColumn("reason", reason)


def _field(name: str, kind: str | None = None) -> Column:
    """A field of the payload, from whichever parse took it; ``kind`` is the type to read a variant as."""
    typed, variant = F.col(f"_t.{name}"), F.col(f"_p.{name}")
    return F.when(F.col("_t").isNotNull(), typed).otherwise(variant if kind is None else F.try_variant_get(variant, "$", kind))


def _decoded_columns() -> list[Column]:
    return [
        F.variant_get(_field("station_id"), "$", "string").alias("station_id"),
        F.col("_event_time").alias("event_time"),
        _field("line_length", "int").alias("line_length"),
        _field("seq", "bigint").alias("seq"),
        *[_number(_field(c, "double")).alias(c) for c in CHANNELS],
        F.col("topic"),
        F.col("partition"),
        F.col("offset"),
        F.col("timestamp").alias("published_at"),
    ]


def decode_messages(messages: DataFrame) -> DataFrame:
    """Accepted messages as observations plus ``topic, partition, offset, published_at``."""
    return rows_where(_with_payload(messages), F.col("reason").isNull(), _decoded_columns())


_REJECT_COLUMNS = ("topic", "partition", "offset", "timestamp", "value", "reason")


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Messages that cannot become observations, with the first failing reason."""
    return rows_where(_with_payload(messages), F.col("reason").isNotNull(), [F.col(c) for c in _REJECT_COLUMNS])


def judged_messages(messages: DataFrame) -> DataFrame:
    """Every message, parsed once for both outcomes.

    An accepted one has its observation, a rejected one its ``value`` and ``reason``;
    :func:`accepted_of` and :func:`rejected_of` give them the columns of
    :func:`decode_messages` and :func:`rejected_messages`.
    """
    accepted = F.col("reason").isNull()
    columns = dict(zip(DECODED_COLUMNS, _decoded_columns(), strict=True))
    return _with_payload(messages).select(
        *[F.when(accepted, columns[c]).alias(c) for c in OBSERVATION_COLUMNS],
        *[columns[c] for c in ARRIVAL_COLUMNS],
        F.when(~accepted, F.col("value")).alias("value"),
        "reason",
    )


def accepted_of(judged: DataFrame) -> DataFrame:
    return judged.where("reason IS NULL").select(*DECODED_COLUMNS)


def rejected_of(judged: DataFrame) -> DataFrame:
    return judged.where("reason IS NOT NULL").withColumnRenamed("published_at", "timestamp").select(*_REJECT_COLUMNS)


def encode_messages(observations: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Observations as keyed JSON payloads addressed to ``<STATION>-TXT``.

    Times are written with six fractional digits and a ``Z``; readings are
    JSON numbers (doubles print exactly) and missing ones ``null``. Columns
    named in ``keep`` are passed through.
    """
    time_text = iso_utc_micros(F.col("event_time"))
    payload = F.to_json(
        F.struct(
            F.col("station_id"),
            time_text.alias("event_time"),
            F.col("line_length"),
            F.col("seq"),
            *[F.col(c) for c in CHANNELS],
        ),
        {"ignoreNullFields": "false"},
    )
    return observations.select(
        F.encode(F.col("station_id"), "UTF-8").alias("key"),
        F.encode(payload, "UTF-8").alias("value"),
        F.concat(F.col("station_id"), F.lit("-TXT")).alias("topic"),
        *[F.col(k) for k in keep],
    )


def read_topics(spark: SparkSession, topics: list[str] | None = None, *, fmt: str = "kafka",
                options: dict[str, str] | None = None, path: str | None = None) -> DataFrame:
    """Bounded read of topics from the earliest to the latest retained offset.

    With ``fmt="kafka"`` the topics are subscribed by name through the Kafka
    source (``options`` supply the brokers). Any other format reads a stored
    message log at ``path`` and keeps the requested topics.
    """
    if fmt == "kafka":
        reader = spark.read.format("kafka").options(**(options or {}))
        reader = reader.option("subscribe", ",".join(topics or [])).option("startingOffsets", "earliest")
        return reader.option("endingOffsets", "latest").load().select(*MESSAGE_SCHEMA.fieldNames())
    log = spark.read.format(fmt).schema(MESSAGE_SCHEMA).options(**(options or {})).load(path)
    return scan_topic(log, topics)


def scan_topic(log: DataFrame, topics: DataFrame | list[str] | None) -> DataFrame:
    """Every retained message of the given topics, columns unchanged.

    ``topics`` is a list of names or a DataFrame with a ``topic`` column (for
    example the routed manifest); a DataFrame is applied as a semi-join, so
    the subscription never passes through the driver.
    """
    if topics is None:
        return log
    if isinstance(topics, DataFrame):
        return log.join(topics.select("topic").distinct(), "topic", "left_semi").select(*MESSAGE_SCHEMA.fieldNames())
    return log.filter(F.col("topic").isin(list(topics)))
