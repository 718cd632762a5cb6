"""Read and parse the bot's update feed: JSON responses, each with a `result` array of updates.

Each response is first split into entries, which are then parsed individually, so that an entry
with an unexpected schema does not affect the others.
"""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    get,
    inline_outer,
    lit,
    posexplode_outer,
    regexp_replace,
    size,
    transform,
    unix_seconds,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.streaming import DataStreamReader

from casewire.functions.dates import from_epoch_seconds
from casewire.functions.numbers import parse_id
from casewire.schemas import POLL_RESPONSES
from casewire.sources.tables import landing_reader
from casewire.workspace.scratch import materialize

# Update kinds, in order of precedence when classifying an entry.
UPDATE_KINDS = (
    "message",
    "edited_message",
    "channel_post",
    "my_chat_member",
    "inline_query",
)

# Ids are declared as strings because the feed encodes them as either JSON numbers or strings.
_MESSAGE_ENTRY_SCHEMA = (
    "update_id bigint, message struct<chat struct<id string>, text string>"
)
_CONTENT_SCHEMA = """struct<
    chat struct<id string, type string>, `from` struct<id string, language_code string>,
    date bigint, text string, new_chat_member struct<status string>, migrate_to_chat_id string
>"""
_UPDATE_ENTRY_SCHEMA = ", ".join(
    ["update_id bigint", *(f"{kind} {_CONTENT_SCHEMA}" for kind in UPDATE_KINDS)]
)
_RESPONSE_FILE_GLOB = "*.json"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_QUOTED_BRACE_PATTERN = r'"(?=(?: |\\[nrt])*+(?:\{|\\u00[027]))'


class ParsedFeed(NamedTuple):
    """Chat messages and rejected records parsed from poll responses."""

    messages: DataFrame  # schemas.CHAT_MESSAGES
    rejects: DataFrame  # schemas.REJECTS


def scan_updates(
    spark: SparkSession,
    folder: str,
    bundled: bool = False,
    file_paths: Collection[str] | None = None,
) -> DataFrame:
    """Read the responses under `folder` as `poll_id`, `polled_at` and `body`.

    Each `.json` file is one response, with its modification time as `polled_at`. The id is the
    number in `<number>.json`, or a hash of the path for other file names. High-volume feeds should
    use `bundled` to avoid millions of small files: one JSON line
    `{"poll_id", "polled_at", "body"}` per poll. `file_paths` restricts the read to a subset of
    `list_feed_files`; other files are not opened.
    """
    file_filter = (
        lit(True)
        if file_paths is None
        else col("_metadata.file_path").isin(list(file_paths))
    )
    return _read_responses(
        spark.read.option("recursiveFileLookup", True), folder, bundled, file_filter
    )


def list_feed_files(
    spark: SparkSession, folder: str, bundled: bool = False
) -> DataFrame:
    """List the path (`file`) and size (`bytes`) of each file that `scan_updates` would read."""
    pattern = "*" if bundled else _RESPONSE_FILE_GLOB
    files = spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter=pattern
    )
    return files.selectExpr("_metadata.file_path AS file", "length AS bytes")


def stream_updates(
    spark: SparkSession, folder: str, bundled: bool = False
) -> DataFrame:
    """Read the responses under `folder` as a stream. See `scan_updates` for the file formats."""
    return _read_responses(landing_reader(spark), folder, bundled, lit(True))


def extract_chat_ids(responses: DataFrame) -> DataFrame:
    """Return one row per message entry with a valid chat id, with its index as `pos`."""
    return _select_chat_messages(_entries(responses))


def parse_feed(responses: DataFrame) -> ParsedFeed:
    """Return the `extract_chat_ids` rows and the rejected records, parsing each response once."""
    is_bad_response = ~col("verdict").isin("ok", "empty")
    has_bad_chat_id = col("has_message") & col("chat_id").isNull()
    reject_columns = {
        "reason": when(is_bad_response, col("verdict")).when(
            has_bad_chat_id, "bad_chat_id"
        ),
        "payload": when(is_bad_response, col("unread_body")).when(
            has_bad_chat_id, col("entry")
        ),
    }
    parsed = materialize(
        _entries(responses).withColumns(reject_columns).drop("unread_body", "entry")
    )
    source = concat_ws("/", lit("poll"), "poll_id", "pos").alias("source")
    return ParsedFeed(
        _select_chat_messages(parsed),
        parsed.where("reason IS NOT NULL").select(source, "reason", "payload"),
    )


def extract_updates(responses: DataFrame) -> DataFrame:
    """Flatten entries of any kind that have an integer `update_id` into the update log columns."""
    kind = coalesce(*(when(col(k).isNotNull(), k) for k in UPDATE_KINDS), lit("other"))
    return (
        _explode_entries(responses, _UPDATE_ENTRY_SCHEMA)
        .where("update_id IS NOT NULL")
        .withColumn("content", coalesce(*UPDATE_KINDS))
        .select(
            "poll_id",
            "polled_at",
            "pos",
            "update_id",
            kind.alias("kind"),
            parse_id(col("content.chat.id")).alias("chat_id"),
            col("content.chat.type").alias("chat_type"),
            parse_id(col("content.from.id")).alias("sender_id"),
            "content.from.language_code",
            from_epoch_seconds(col("content.date")).alias("sent_at"),
            "content.text",
            col("content.new_chat_member.status").alias("member_status"),
            parse_id(col("content.migrate_to_chat_id")).alias("migrate_to_chat_id"),
        )
    )


def audit_responses(responses: DataFrame) -> DataFrame:
    """Return each response's `verdict` and counts of entries, unusable entries and unique chats."""
    messages = transform(
        coalesce("result", array()),
        lambda e: _parse_entry(e, _MESSAGE_ENTRY_SCHEMA)["message"],
    )
    chat_ids = transform("messages", lambda message: parse_id(message["chat"]["id"]))
    return (
        _classify_responses(responses)
        .withColumn("messages", array_compact(messages))
        .withColumn("chat_ids", array_compact(chat_ids))
        .selectExpr(
            "poll_id",
            "verdict",
            "bigint(coalesce(array_size(result), 0)) AS entries",
            "entries - size(messages) AS no_message",
            "bigint(size(messages) - size(chat_ids)) AS bad_chat_id",
            "bigint(size(array_distinct(chat_ids))) AS chats",
        )
    )


def _read_responses(
    reader: DataFrameReader | DataStreamReader,
    folder: str,
    bundled: bool,
    file_filter: Column,
) -> DataFrame:
    if bundled:
        # Use a corrupt record's raw text as its body so that it is quarantined downstream.
        records = reader.schema(f"{POLL_RESPONSES}, damaged string").json(
            folder, columnNameOfCorruptRecord="damaged"
        )
        body = coalesce("body", "damaged").alias("body")
        poll_id = coalesce("poll_id", xxhash64(body)).alias("poll_id")
        return records.where(file_filter).select(poll_id, "polled_at", body)

    files = reader.text(
        folder, wholetext=True, pathGlobFilter=_RESPONSE_FILE_GLOB
    ).where(file_filter)
    file_number = parse_id(regexp_replace("_metadata.file_name", r"\.json\z", ""))
    return files.select(
        coalesce(file_number, xxhash64("_metadata.file_path")).alias("poll_id"),
        from_epoch_seconds(unix_seconds("_metadata.file_modification_time")).alias(
            "polled_at"
        ),
        col("value").alias("body"),
    )


def _parse_body(fields: str) -> Column:
    """Parse `body` into a struct of `fields`, or null unless it is exactly one JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the body is wrapped
    in an array and followed by a sentinel holding its hash, which must parse as the second element.
    """
    body_hash = xxhash64("body")
    wrapped_body = concat(
        lit("["), "body", lit(',{"_seal":'), body_hash.cast("string"), lit("}]")
    )
    parsed = from_json(
        wrapped_body, f"array<struct<{fields}, _seal bigint>>", _STRICT_JSON_OPTIONS
    )
    # Bind the result to a lambda variable so it can be referenced twice without reparsing.
    return transform(
        array(parsed),
        lambda pair: when(get(pair, 1)["_seal"] == body_hash, get(pair, 0)),
    )[0]


def _evaluate_once(struct: Column) -> Column:
    """Expand a struct into columns so that filter pushdown cannot make Spark re-evaluate it."""
    return inline_outer(array(struct))


def _classify_responses(responses: DataFrame) -> DataFrame:
    """Add each response's `verdict` and `result`, leaving the entries as raw JSON strings."""
    verdict = (
        when(size("result") > 0, "ok")
        .when(col("result").isNotNull(), "empty")
        .when(col("body").isNull() | col("body").rlike(r"(?U)\A\s*\z"), "no_body")
        .when(_parse_body("ok boolean").isNotNull(), "no_result")
        .otherwise("not_json")
    )
    parsed = responses.select("*", _evaluate_once(_parse_body("result array<string>")))
    return parsed.withColumns({"verdict": verdict, "result": _nullify_quoted_objects()})


def _nullify_quoted_objects() -> Column:
    """Null out string entries in `result` that contain JSON and would be mistaken for objects.

    To distinguish them from real objects, such strings are prefixed with a letter and the body is
    parsed again. Only bodies containing a quoted brace need the second parse.
    """
    has_quoted_brace = col("body").contains("\\") & col("body").rlike(
        _QUOTED_BRACE_PATTERN
    )
    prefixed_body = regexp_replace("body", _QUOTED_BRACE_PATTERN, '"x')
    prefixed_entries = from_json(
        prefixed_body, "result array<string>", _STRICT_JSON_OPTIONS
    )["result"]
    objects = zip_with(
        "result",
        prefixed_entries,
        lambda entry, prefixed: when(prefixed.startswith("{"), entry),
    )
    return when(has_quoted_brace, objects).otherwise(col("result"))


def _explode_entries(responses: DataFrame, entry_schema: str) -> DataFrame:
    """Explode to one parsed row per `entry`. A response with none yields a row with null `pos`."""
    return (
        _classify_responses(responses)
        .withColumn("unread_body", when(col("result").isNull(), col("body")))
        .select(
            "poll_id",
            "polled_at",
            "verdict",
            "unread_body",
            posexplode_outer("result").alias("pos", "entry"),
        )
        .withColumn("pos", col("pos").cast("bigint"))
        .select("*", _evaluate_once(_parse_entry(col("entry"), entry_schema)))
    )


def _parse_entry(entry: Column, schema: str) -> Column:
    return from_json(entry, schema, _STRICT_JSON_OPTIONS)


def _entries(responses: DataFrame) -> DataFrame:
    fields = {
        "has_message": col("message").isNotNull(),
        "chat_id": parse_id(col("message.chat.id")),
        "text": col("message.text"),
    }
    return (
        _explode_entries(responses, _MESSAGE_ENTRY_SCHEMA)
        .withColumns(fields)
        .drop("message")
    )


def _select_chat_messages(entries: DataFrame) -> DataFrame:
    return entries.where("chat_id IS NOT NULL").select(
        "poll_id", "polled_at", "pos", "chat_id", "update_id", "text"
    )
