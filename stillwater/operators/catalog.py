"""The station catalog as tables.

The catalog store keeps one record per key as (key, field, value) strings:
``stationId``, ``reportFrequencyMinutes``, ``lastReport`` and one field per
feed holding its load status. This module reads those rows into station
records, writes records back as rows, and applies the catalog's updates
(status changes, upserts, reconciliation with the disk, deletions) as joins
and aggregations, so no station is looked up one at a time.

Record shape: ``station_id, station_kind, report_frequency_minutes,
last_report, feeds`` where ``feeds`` is a sorted array of ``FEED=STATUS``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stillwater.functions.feeds import feed_name, is_feed_type, status_code, status_description
from stillwater.functions.stations import canonical_station_id, station_kind
from stillwater.functions.time import utc_fraction_text, utc_seconds_text, utc_timestamp_from_text
from stillwater.schema import (
    CATALOG_SCHEMA,
    FIELD_FREQUENCY,
    FIELD_LAST_REPORT,
    FIELD_STATION_ID,
    SUPPORTED_FEEDS,
)

CATALOG_COLUMNS = tuple(CATALOG_SCHEMA.fieldNames())


def epoch() -> Column:
    return F.timestamp_seconds(F.lit(0))

LAST_REPORT_PATTERN = "yyyy-MM-dd HH:mm:ss[.SSSSSSSSS]"


def feed_entry(feed: Column, status: Column) -> Column:
    return F.concat(feed, F.lit("="), status)


def entry_feed(entry: Column) -> Column:
    return F.substring_index(entry, "=", 1)


def entry_status(entry: Column) -> Column:
    return F.substring_index(entry, "=", -1)


def catalog_from_fields(fields: DataFrame) -> DataFrame:
    """Station records rebuilt from the store's (station_id = key, field, value) rows.

    A record needs ``stationId`` (trimmed, upper-cased, at least four
    characters) and ``reportFrequencyMinutes`` (a trimmed integer).
    ``lastReport`` absent means the epoch; unreadable means NULL. Feed fields
    are kept when the trimmed name is a feed type and the trimmed value a
    known status, both ignoring case; an upper-case field name wins over other
    spellings of the same feed. Among records that name the same station, the
    one stored under that very key wins, else the greatest key.
    """
    f = fields.select(F.col("station_id").alias("key"), "field", "value")
    records = f.groupBy("key").agg(
        F.max(F.when(F.col("field") == FIELD_STATION_ID, F.col("value"))).alias("_sid"),
        F.max(F.when(F.col("field") == FIELD_FREQUENCY, F.col("value"))).alias("_freq"),
        F.max(F.when(F.col("field") == FIELD_LAST_REPORT, F.col("value"))).alias("_last"),
        F.count_if(F.col("field") == FIELD_LAST_REPORT).alias("_has_last"),
    )
    freq_text = F.trim("_freq")
    freq = F.when(freq_text.rlike(r"^[+-]?[0-9]+$"), freq_text.try_cast("int"))
    last = F.when(F.col("_has_last") == 0, epoch()).otherwise(
        utc_timestamp_from_text(F.trim("_last"), LAST_REPORT_PATTERN)
    )
    records = records.select(
        "key",
        canonical_station_id(F.col("_sid")).alias("station_id"),
        freq.alias("report_frequency_minutes"),
        last.alias("last_report"),
    ).filter(F.col("station_id").isNotNull() & F.col("report_frequency_minutes").isNotNull())

    feed_rows = f.filter(is_feed_type(F.col("field")) & status_code(F.col("value")).isNotNull()).select(
        "key",
        feed_name(F.col("field")).alias("feed"),
        status_code(F.col("value")).alias("status"),
        (F.trim("field") == F.upper(F.trim("field"))).alias("_upper"),
        F.col("field").alias("_field"),
    )
    best = F.max_by(F.col("status"), F.struct("_upper", "_field"))
    feeds = feed_rows.groupBy("key", "feed").agg(best.alias("status")).groupBy("key").agg(
        F.array_sort(F.collect_list(feed_entry(F.col("feed"), F.col("status")))).alias("feeds")
    )
    joined = records.join(feeds, "key", "left").withColumn(
        "feeds", F.coalesce(F.col("feeds"), F.array().cast("array<string>"))
    )
    w = Window.partitionBy("station_id").orderBy((F.col("key") == F.col("station_id")).desc(), F.col("key").desc())
    winners = joined.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1)
    return winners.select(
        "station_id",
        station_kind(F.col("station_id")).alias("station_kind"),
        "report_frequency_minutes",
        "last_report",
        "feeds",
    )


def catalog_to_fields(catalog: DataFrame) -> DataFrame:
    """Records flattened to (station_id, field, value) store rows.

    ``lastReport`` is written as ``yyyy-MM-dd HH:mm:ss.f`` in UTC, with the
    fraction's trailing zeros dropped but at least one digit (the epoch is
    ``1970-01-01 00:00:00.0``), and no row when NULL. Feeds are written with
    their status descriptions.
    """
    base = catalog.select(
        "station_id",
        F.array(
            F.struct(F.lit(FIELD_STATION_ID).alias("field"), F.col("station_id").alias("value")),
            F.struct(
                F.lit(FIELD_FREQUENCY).alias("field"),
                F.col("report_frequency_minutes").cast("string").alias("value"),
            ),
            F.struct(F.lit(FIELD_LAST_REPORT).alias("field"), last_report_text(F.col("last_report")).alias("value")),
        ).alias("_fixed"),
        F.transform(
            "feeds",
            lambda e: F.struct(entry_feed(e).alias("field"), status_description(entry_status(e)).alias("value")),
        ).alias("_feeds"),
    )
    rows = base.select("station_id", F.explode(F.concat("_fixed", "_feeds")).alias("_r"))
    return rows.select("station_id", "_r.field", "_r.value").filter(F.col("value").isNotNull())


def last_report_text(ts: Column) -> Column:
    seconds = utc_seconds_text(ts)
    fraction = F.regexp_replace(utc_fraction_text(ts), "0+$", "")
    return F.when(ts.isNotNull(), F.concat(seconds, F.lit("."), F.when(fraction == "", F.lit("0")).otherwise(fraction)))


def classify_stations(raw_ids: DataFrame, column: str = "station_id") -> DataFrame:
    """One row per distinct raw id: canonical id, kind and validity."""
    raw = raw_ids.select(F.col(column).alias("raw_id")).distinct()
    sid = canonical_station_id(F.col("raw_id"))
    return raw.select(
        "raw_id",
        sid.alias("station_id"),
        station_kind(sid).alias("station_kind"),
        sid.isNotNull().alias("valid"),
    )


def new_station_records(station_ids: DataFrame, feed: str = "TXT", status: str = "DOWNLOADED") -> DataFrame:
    """Fresh records: frequency 0, last report at the epoch, one feed in ``status``."""
    ids = station_ids.select("station_id").distinct()
    return ids.select(
        "station_id",
        station_kind(F.col("station_id")).alias("station_kind"),
        F.lit(0).cast("int").alias("report_frequency_minutes"),
        epoch().alias("last_report"),
        F.array(F.lit(f"{feed}={status}")).alias("feeds"),
    )


def bootstrap_catalog(text_inventory: DataFrame) -> DataFrame:
    """First catalog from the text files on disk: every station with TXT downloaded."""
    return new_station_records(text_inventory)


def catalog_feeds(catalog: DataFrame) -> DataFrame:
    """(station_id, feed, status) rows of the catalog's feeds."""
    return catalog.select("station_id", F.explode("feeds").alias("_e")).select(
        "station_id", entry_feed(F.col("_e")).alias("feed"), entry_status(F.col("_e")).alias("status")
    )


def read_stations(catalog: DataFrame) -> DataFrame:
    """Records with the status of the supported text feed (NULL when absent)."""
    txt = F.filter("feeds", lambda e: entry_feed(e) == F.lit("TXT"))
    return catalog.select(
        "station_id",
        "station_kind",
        "report_frequency_minutes",
        "last_report",
        entry_status(F.get(txt, 0)).alias("txt_status"),
    )


def lookup_feed_status(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Status of each requested (station_id, feed); NULL when unknown."""
    return requests.join(catalog_feeds(catalog), ["station_id", "feed"], "left").select(
        "station_id", "feed", "status"
    )


def _checked_changes(changes: DataFrame, catalog: DataFrame) -> DataFrame:
    known = catalog.select(F.col("station_id").alias("_known")).distinct()
    c = changes.select(
        "change_id",
        F.col("station_id").alias("raw_station_id"),
        F.col("feed").alias("raw_feed"),
        F.col("status").alias("raw_status"),
        "changed_at",
        F.upper(F.trim("station_id")).alias("station_id"),
        feed_name(F.col("feed")).alias("feed"),
        status_code(F.col("status")).alias("status"),
    )
    c = c.join(known, c["station_id"] == known["_known"], "left")
    reason = (
        F.when(F.col("_known").isNull(), F.lit("unknown_station"))
        .when(~is_feed_type(F.col("raw_feed")), F.lit("unknown_feed"))
        .when(F.col("status").isNull(), F.lit("unknown_status"))
    )
    return c.withColumn("reason", reason).drop("_known")


def ignored_status_changes(changes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Requested changes that do not apply, with the reason."""
    return _checked_changes(changes, catalog).filter(F.col("reason").isNotNull()).select(
        "change_id",
        F.col("raw_station_id").alias("station_id"),
        F.col("raw_feed").alias("feed"),
        F.col("raw_status").alias("status"),
        "changed_at",
        "reason",
    )


def update_feed_status(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """(station_id, feed, status, changed_at) of the catalog after applying the changes.

    Per (station, feed) the applying change with the latest ``changed_at``
    wins, ties to the greatest ``change_id``; it may overwrite any status and
    may add a feed. ``changed_at`` is NULL where no change applied.
    """
    applying = _checked_changes(changes, catalog).filter(F.col("reason").isNull())
    winner = F.max_by(F.struct("status", "changed_at"), F.struct("changed_at", "change_id"))
    latest = applying.groupBy("station_id", "feed").agg(winner.alias("_w")).select(
        "station_id", "feed", F.col("_w.status").alias("_new"), F.col("_w.changed_at").alias("changed_at")
    )
    merged = catalog_feeds(catalog).join(latest, ["station_id", "feed"], "full")
    return merged.select(
        "station_id", "feed", F.coalesce(F.col("_new"), F.col("status")).alias("status"), "changed_at"
    )


def catalog_with_feed_status(catalog: DataFrame, feed_status: DataFrame) -> DataFrame:
    """Catalog records whose feeds are replaced by ``feed_status`` (station_id, feed, status)."""
    feeds = feed_status.groupBy("station_id").agg(
        F.array_sort(F.collect_list(feed_entry(F.col("feed"), F.col("status")))).alias("_feeds")
    )
    joined = catalog.join(feeds, "station_id", "left")
    return joined.select(
        "station_id", "station_kind", "report_frequency_minutes", "last_report",
        F.coalesce(F.col("_feeds"), F.array().cast("array<string>")).alias("feeds"),
    )


def set_feed_status(catalog: DataFrame, selected: DataFrame, status: str) -> DataFrame:
    """Catalog with the (station_id, feed) pairs of ``selected`` set to ``status``."""
    sel = selected.select("station_id", "feed").distinct().withColumn("_set", F.lit(status))
    feeds = catalog_feeds(catalog).join(sel, ["station_id", "feed"], "full").select(
        "station_id", "feed", F.coalesce(F.col("_set"), F.col("status")).alias("status")
    )
    feeds = feeds.join(catalog.select("station_id"), "station_id", "left_semi")
    return catalog_with_feed_status(catalog, feeds)


def feeds_by_status(catalog: DataFrame, status: str = "LOADED", feeds: tuple[str, ...] = SUPPORTED_FEEDS) -> DataFrame:
    """(station_id, feed) pairs in ``status``, supported feeds only."""
    return catalog_feeds(catalog).filter((F.col("status") == status) & F.col("feed").isin(list(feeds))).select(
        "station_id", "feed"
    )


def _merge_feed_entries(old: Column, new: Column) -> Column:
    new_feeds = F.transform(new, entry_feed)
    kept = F.filter(old, lambda e: ~F.array_contains(new_feeds, entry_feed(e)))
    return F.array_sort(F.concat(kept, new))


def upsert_stations(catalog: DataFrame, records: DataFrame) -> DataFrame:
    """Inserts records or overwrites the fields they supply.

    Ids shorter than four characters are rejected. For a station in both,
    frequency and last report come from the saved record and feeds are the
    union, a feed in both taking the saved status.
    """
    saved = records.filter(F.char_length("station_id") >= 4).select(
        *[F.col(c).alias(f"n_{c}") for c in CATALOG_COLUMNS]
    )
    old = catalog.select(*[F.col(c).alias(f"o_{c}") for c in CATALOG_COLUMNS])
    j = old.join(saved, old["o_station_id"] == saved["n_station_id"], "full")
    both = F.col("o_station_id").isNotNull() & F.col("n_station_id").isNotNull()

    def pick(c: str) -> Column:
        return F.coalesce(F.col(f"n_{c}"), F.col(f"o_{c}")) if c != "feeds" else F.when(
            both, _merge_feed_entries(F.col("o_feeds"), F.col("n_feeds"))
        ).otherwise(F.coalesce(F.col("n_feeds"), F.col("o_feeds")))

    return j.select(
        F.coalesce("n_station_id", "o_station_id").alias("station_id"),
        F.coalesce("n_station_kind", "o_station_kind").alias("station_kind"),
        F.when(F.col("n_station_id").isNotNull(), F.col("n_report_frequency_minutes"))
        .otherwise(F.col("o_report_frequency_minutes")).alias("report_frequency_minutes"),
        F.when(F.col("n_station_id").isNotNull(), F.col("n_last_report"))
        .otherwise(F.col("o_last_report")).alias("last_report"),
        pick("feeds").alias("feeds"),
    )


def reconcile_catalog(catalog: DataFrame, disk: DataFrame) -> DataFrame:
    """Catalog compared with the stations on disk by key.

    ``action`` is ``added`` (disk only; the disk record), ``kept`` (both; the
    catalog record, statuses intact) or ``removed`` (catalog only).
    """
    old = catalog.select(*[F.col(c).alias(f"o_{c}") for c in CATALOG_COLUMNS])
    new = disk.select(*[F.col(c).alias(f"n_{c}") for c in CATALOG_COLUMNS])
    j = old.join(new, old["o_station_id"] == new["n_station_id"], "full")
    in_old = F.col("o_station_id").isNotNull()
    in_new = F.col("n_station_id").isNotNull()
    action = F.when(in_old & in_new, "kept").when(in_new, "added").otherwise("removed")
    return j.select(
        *[F.when(in_old, F.col(f"o_{c}")).otherwise(F.col(f"n_{c}")).alias(c) for c in CATALOG_COLUMNS],
        action.alias("action"),
    )


def delete_stations(catalog: DataFrame, retirements: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(catalog without the retired stations, one-row counts ``deleted, remaining``)."""
    retired = retirements.select(F.upper(F.trim("station_id")).alias("station_id")).distinct()
    marked = catalog.join(retired.withColumn("_retired", F.lit(True)), "station_id", "left")
    marked = marked.withColumn("_retired", F.coalesce("_retired", F.lit(False)))
    remaining = marked.filter(~F.col("_retired")).select(*CATALOG_COLUMNS)
    counts = marked.agg(
        F.count_if("_retired").alias("deleted"), F.count_if(~F.col("_retired")).alias("remaining")
    )
    return remaining, counts


def update_last_report(catalog: DataFrame, latest: DataFrame) -> DataFrame:
    """Catalog with each station's last report from ``latest`` (station_id, event_time)."""
    newest = latest.select("station_id", F.col("event_time").alias("_latest"))
    j = catalog.join(newest, "station_id", "left")
    return j.select(
        "station_id", "station_kind", "report_frequency_minutes",
        F.coalesce("_latest", "last_report").alias("last_report"), "feeds",
    )


def resolve_feed_files(requests: DataFrame, inventory: DataFrame) -> DataFrame:
    """Latest file (by modified time, ties to the greatest path) for each request."""
    latest = inventory.groupBy("station_id", "feed").agg(
        F.max_by(F.struct("path", "modified_at"), F.struct("modified_at", "path")).alias("_f")
    )
    return requests.join(latest, ["station_id", "feed"], "left").select(
        "station_id", "feed", F.col("_f.path").alias("path"), F.col("_f.modified_at").alias("modified_at")
    )
