"""Station text files: from raw lines to typed observations.

A station file holds two ``#`` header lines and then one report per line:
``YYYY MM DD hh mm`` followed by 14 readings, right-aligned in runs of spaces,
with ``MM`` for a missing reading. Each line is

1. cleaned: every ``MM`` becomes ``NaN`` and every run of spaces one space;
2. split on single spaces (an empty trailing token is dropped);
3. typed: tokens 1-5 must be integers forming a valid UTC minute, tokens 6-19
   signed decimals or ``NaN`` (which becomes NULL); later tokens are ignored.

Lines that fail any step are quarantined with a reason and never turn into
missing readings, so a damaged line can never look like a silent channel.
Everything runs as built-in column expressions inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stillwater.functions.frames import rows_where
from stillwater.functions.stations import station_id_from_path
from stillwater.schema import CHANNELS, OBSERVATION_COLUMNS

TOKENS_PER_REPORT = 19
TIME_TOKENS = 5
MISSING_MARKER = "MM"

REASON_BLANK = "blank"
REASON_TOO_FEW = "too_few_tokens"
REASON_BAD_TIME = "bad_time"
REASON_BAD_READING = "bad_reading"


def clean_line(line: Column) -> Column:
    """Missing marker to ``NaN``, then runs of two or more spaces to one."""
    return F.regexp_replace(F.replace(line, F.lit(MISSING_MARKER), F.lit("NaN")), " {2,}", " ")


def is_header(line: Column) -> Column:
    return line.startswith("#")


def _event_time(tokens: Column) -> Column:
    parts = [F.get(tokens, i).try_cast("int") for i in range(TIME_TOKENS)]
    return F.try_make_timestamp(
        years=parts[0], months=parts[1], days=parts[2], hours=parts[3], mins=parts[4],
        secs=F.lit(0), timezone=F.lit("UTC"),
    )


def _reading(token: Column) -> Column:
    return F.when(token != F.lit("NaN"), token.try_cast("double"))


# Groups that keep no text and repeats that never give back (``*+``), as a line
# can be read in one way only.
_INT = r"[+-]?[0-9]++"
_NUM = r"(?:NaN|[+-]?(?:[0-9]++(?:\.[0-9]*+)?+|\.[0-9]++))"
# Whole-line checks on the cleaned, right-trimmed line (tokens are separated by
# single spaces): at least 19 tokens; five integer tokens first; then 14
# readings. Each is one compiled regular expression inside generated code. The end
# is \z, because $ would also match before a line terminator left in the line.
ENOUGH_TOKENS = r"^(?:[^ ]*+ ){%d}" % (TOKENS_PER_REPORT - 1)
TIME_TOKENS_OK = r"^(?:%s ){%d}" % (_INT, TIME_TOKENS)
_READINGS = r"(?:%s ){%d}%s(?: |\z)" % (_NUM, len(CHANNELS) - 1, _NUM)
READINGS_OK = r"^(?:[^ ]*+ ){%d}" % TIME_TOKENS + _READINGS
# All three in one, which most lines meet.
REPORT_OK = TIME_TOKENS_OK + _READINGS


def _with_parse(lines: DataFrame) -> DataFrame:
    """Adds ``cleaned``, ``_tokens``, ``_time`` and ``reason`` (NULL when accepted)."""
    df = lines.filter(~is_header(F.col("line"))).withColumn("cleaned", clean_line(F.col("line")))
    df = df.withColumn("_trimmed", F.rtrim("cleaned"))
    df = df.withColumn("_tokens", F.split("_trimmed", " "))
    df = df.withColumn("_time", _event_time(F.col("_tokens")))
    trimmed = F.col("_trimmed")
    reason = (
        F.when(F.col("_time").isNotNull() & trimmed.rlike(REPORT_OK), F.lit(None).cast("string"))
        .when(trimmed == "", F.lit(REASON_BLANK))
        .when(~trimmed.rlike(ENOUGH_TOKENS), F.lit(REASON_TOO_FEW))
        .when(~trimmed.rlike(TIME_TOKENS_OK) | F.col("_time").isNull(), F.lit(REASON_BAD_TIME))
        .when(~trimmed.rlike(READINGS_OK), F.lit(REASON_BAD_READING))
    )
    return df.withColumn("reason", reason).drop("_trimmed")


def clean_feed_lines(lines: DataFrame) -> DataFrame:
    """Non-header lines with their cleaned text: ``line_id, path, line_no, cleaned``."""
    return lines.filter(~is_header(F.col("line"))).select(
        "line_id", "path", "line_no", clean_line(F.col("line")).alias("cleaned")
    )


def _observation_projection(tokens: Column, cleaned: Column, time: Column, path: Column) -> list[Column]:
    cols = [
        station_id_from_path(path).alias("station_id"),
        time.alias("event_time"),
        F.char_length(cleaned).cast("int").alias("line_length"),
        F.xxhash64(cleaned).alias("seq"),
    ]
    cols += [_reading(F.get(tokens, TIME_TOKENS + i)).alias(c) for i, c in enumerate(CHANNELS)]
    return cols


def type_observations(lines: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Accepted report lines as observations, plus the ``keep`` source columns.

    ``seq`` is XXH64 (seed 42) of the cleaned line, a tie-breaker that is the
    same for the same report in every download and in every message.
    """
    parsed = _with_parse(lines)
    cols = _observation_projection(F.col("_tokens"), F.col("cleaned"), F.col("_time"), F.col("path"))
    return rows_where(parsed, F.col("reason").isNull(), cols + [F.col(k) for k in keep])


def read_observations(lines: DataFrame) -> DataFrame:
    """Typed observations, one per accepted line (repeats included)."""
    return type_observations(lines, keep=()).select(*OBSERVATION_COLUMNS)


_REJECT_COLUMNS = ("line_id", "path", "line_no", "line", "reason")


def rejected_feed_lines(lines: DataFrame) -> DataFrame:
    """Non-header lines that cannot become observations, with the first failing reason."""
    parsed = _with_parse(lines)
    return rows_where(parsed, F.col("reason").isNotNull(), [F.col(c) for c in _REJECT_COLUMNS])


def parse_feed_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Observations with their line_id, and the quarantined lines; each parses the lines it reads."""
    return type_observations(lines), rejected_feed_lines(lines)


def read_feed_text_files(spark: SparkSession, root: str, name_filter: str = "*.{txt,TXT}") -> DataFrame:
    """Station text files under ``root`` (any depth) as rows of the feed-lines shape.

    Files are found by recursive lookup and a file-name filter rather than a
    path glob, because download folders are named by time (``...T13:15Z``)
    and a colon cannot appear in a glob pattern. ``line_no`` follows the byte
    order of each file: text splits of one file are read in order, so an
    increasing row id orders its lines. The window runs per file, whose size
    is bounded by its 45 days of history.
    """
    reader = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", name_filter)
    raw = reader.text(root).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("file_modified_at"),
        F.monotonically_increasing_id().alias("_row"),
    )
    w = Window.partitionBy("path").orderBy("_row")
    numbered = raw.withColumn("line_no", F.row_number().over(w))
    return numbered.select(
        F.xxhash64("path", "line_no").alias("line_id"), "path", "line_no", "line", "file_modified_at"
    )
