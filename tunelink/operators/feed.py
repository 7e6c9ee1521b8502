"""Operators over the landed feed: records, parsed posts, filters and feed health.

A *record* is one (feed_partition, feed_offset) pair; the landing process may
write the same record more than once as identical rows, which count once. The
same post re-sent under a new offset is a new record.

Posts are parsed once into a VARIANT and projected to narrow columns before
anything is shuffled, so record de-duplication moves a few hundred bytes per
record rather than the whole payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelink.functions import links as L
from tunelink.functions import payload as J
from tunelink.functions import times as T
from tunelink.functions.html import clean_label
from tunelink.functions.reuse import by_column_name

RECORD_KEY = ["feed_partition", "feed_offset"]

PARSED_COLUMNS = ["feed_partition", "feed_offset", "tweet_id", "created_at", "text", "source",
                  "screen_name", "user_name", "urls"]


def distinct_records(feed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per record; repeated landings of a record collapse to one row."""
    df = feed.select(*columns) if columns else feed
    return df.dropDuplicates(RECORD_KEY)


def feed_records(feed: DataFrame) -> DataFrame:
    """Each delivered record's payload once, exactly as stored."""
    return distinct_records(feed, ["feed_partition", "feed_offset", "received_at", "value"])


def computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add ``expr`` as column ``name``, evaluated once per row.

    The value is produced by a one-element ``explode``, which the optimizer
    does not see through. Without it, filters pushed below the projection would
    inline an expensive expression (a JSON parse, an HTML scan) once per use.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


@by_column_name
def payload_fields(doc: Column) -> Column:
    """Struct of the post fields read from a parsed payload."""
    first_kind = F.schema_of_variant(F.try_variant_get(doc, "$.entities.urls[0].expanded_url", "variant"))
    return F.struct(
        J.get_integer(doc, "$.id").alias("tweet_id"),
        J.get_string(doc, "$.created_at").alias("created_at"),
        J.get_string(doc, "$.text").alias("text"),
        J.get_string(doc, "$.source").alias("source"),
        J.get_string(doc, "$.user.screen_name").alias("screen_name"),
        J.get_string(doc, "$.user.name").alias("user_name"),
        J.link_list(doc, "$.entities.urls").alias("urls"),
        F.coalesce(first_kind == F.lit("STRING"), F.lit(False)).alias("first_url_is_text"))


def with_payload_fields(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add the parsed post fields every share job reads.

    Adds ``is_object`` (the whole value is one JSON object), ``tweet_id`` (an
    integer ``id``), ``created_at``, ``text``, ``source``, ``screen_name``,
    ``user_name``, ``urls`` (``entities.urls[].expanded_url``, null when not an
    array) and ``first_url_is_text`` (the first link is a JSON string). Missing
    fields and JSON nulls are null; other non-string values read as JSON text.
    The payload is parsed once into the VARIANT ``_doc``.
    """
    J.allow_repeated_keys(df.sparkSession)
    value = F.col(value_col)
    parsed = computed_once(df, "_raw_doc", J.parse_payload(value))
    obj = J.is_json_object(value, F.col("_raw_doc"))
    checked = computed_once(parsed, "_checked", F.struct(F.when(obj, F.col("_raw_doc")).alias("_doc"),
                                                           obj.alias("is_object")))
    checked = checked.select(*df.columns, "_checked.*")
    fields = payload_fields("_doc")
    return computed_once(checked, "_fields", fields).select(*df.columns, "_doc", "is_object", "_fields.*")


def parse_feed(feed: DataFrame) -> DataFrame:
    """Landed rows (copies included) with the parsed fields and the VARIANT ``_doc``."""
    return with_payload_fields(feed)


def parse_tweets(feed: DataFrame) -> DataFrame:
    """One row per record whose payload is a JSON object, with the post fields."""
    parsed = parse_feed(feed).where(F.col("is_object"))
    return distinct_records(parsed, PARSED_COLUMNS)


def _has_links(urls: Column) -> Column:
    return F.coalesce(F.size(urls) > 0, F.lit(False))


def is_tracked(df: DataFrame) -> Column:
    return F.size(L.matched_terms("text", "urls")) > 0


def is_kept_for_topic(df: DataFrame) -> Column:
    """The share-topic rule: a tracked term, at least one link, and a first link that matches."""
    return (F.col("is_object") & is_tracked(df) & _has_links(F.col("urls"))
            & L.passes_share_filter(F.get(F.col("urls"), 0)))


def track_terms_filter(parsed: DataFrame) -> DataFrame:
    """Posts that mention a tracked term in their text or any of their links."""
    with_terms = parsed.withColumn("matched_terms", L.matched_terms("text", "urls"))
    return with_terms.where(F.size("matched_terms") > 0).select(*RECORD_KEY, "matched_terms")


def has_url_filter(parsed: DataFrame) -> DataFrame:
    """Posts whose top-level link list is non-empty (a null element still counts)."""
    return (parsed.where(_has_links(F.col("urls")))
            .select(*RECORD_KEY, F.size("urls").cast("int").alias("url_count")))


def tweet_fields(parsed: DataFrame) -> DataFrame:
    """The five share fields of every post with links, and whether all are present."""
    return (parsed.where(_has_links(F.col("urls")))
            .select(*RECORD_KEY,
                    F.get(F.col("urls"), 0).alias("spotify_url"),
                    "created_at", "screen_name",
                    F.col("user_name").alias("name"),
                    clean_label("source").alias("sources"),
                    (F.col("created_at").isNotNull() & F.col("source").isNotNull()
                     & F.col("user_name").isNotNull() & F.col("screen_name").isNotNull()).alias("complete")))


def spotify_link_filter(fields: DataFrame) -> DataFrame:
    """Posts whose first link matches the loose share-topic pattern."""
    return fields.where(L.passes_share_filter(F.col("spotify_url"))).select(*RECORD_KEY, "spotify_url")


def feed_ingest_batch(feed: DataFrame) -> DataFrame:
    """Records that enter the share topic, with their payload unchanged."""
    parsed = parse_feed(feed)
    return distinct_records(parsed.where(is_kept_for_topic(parsed)), [*RECORD_KEY, "value"])


def quarantine_reason(df: DataFrame) -> Column:
    doc = F.col("_doc")
    return (F.when(~F.col("is_object"), F.lit("not_json"))
            .when(J.has_key(doc, "$.delete"), F.lit("delete_notice"))
            .when(J.has_key(doc, "$.limit"), F.lit("limit_notice"))
            .when(J.get_array(doc, "$.entities.urls").isNull(), F.lit("no_urls")))


def feed_quarantine(feed: DataFrame) -> DataFrame:
    """Records that are not usable posts, each with the first reason that holds."""
    parsed = parse_feed(feed)
    flagged = parsed.withColumn("reason", quarantine_reason(parsed)).where(F.col("reason").isNotNull())
    return distinct_records(flagged, [*RECORD_KEY, "received_at", "reason", "value"])


def missed_music_links(feed: DataFrame) -> DataFrame:
    """Posts that share a music link but are not kept by the first-link rule, with why."""
    parsed = parse_feed(feed).where(F.col("is_object"))
    parsed = parsed.withColumn("_extended", J.link_list(F.col("_doc"), "$.extended_tweet.entities.urls"))
    not_kept = parsed.where(~(_has_links(F.col("urls")) & L.passes_share_filter(F.get(F.col("urls"), 0))))
    urls = F.coalesce(F.col("urls"), F.array().cast("array<string>"))
    extended = F.coalesce(F.col("_extended"), F.array().cast("array<string>"))
    top_music = F.filter(urls, lambda u: L.is_music_link(u))
    ext_music = F.filter(extended, lambda u: L.is_music_link(u))
    first = F.get(urls, 0)
    first_is_music = L.is_music_link(first)
    reason = (F.when((F.size(top_music) == 0) & (F.size(ext_music) > 0), F.lit("extended_only"))
              .when((F.size(top_music) > 0) & ~first_is_music, F.lit("not_first"))
              .when(first_is_music & F.lower(first).contains(L.MUSIC_HOST) & ~first.contains(L.MUSIC_HOST),
                    F.lit("host_case"))
              .when(first_is_music & (L.url_host(first) == F.lit(L.SHORT_LINK_HOST)), F.lit("short_link"))
              .when(F.size(top_music) > 0, F.lit("other")))
    music_url = F.when(F.col("reason") == "extended_only", F.get(ext_music, 0)).otherwise(F.get(top_music, 0))
    out = not_kept.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return distinct_records(out.select(*RECORD_KEY, "tweet_id", "reason", music_url.alias("music_url")))


def term_match_counts(feed: DataFrame) -> DataFrame:
    """Per tracked term and UTC day of arrival: matching records, and those also kept for the topic."""
    parsed = parse_feed(feed).where(F.col("is_object"))
    rows = parsed.select(*RECORD_KEY, "received_at",
                         L.matched_terms("text", "urls").alias("terms"),
                         is_kept_for_topic(parsed).alias("kept"))
    rows = distinct_records(rows.where(F.size("terms") > 0))
    return (rows.select(F.explode("terms").alias("term"), T.utc_day(F.col("received_at")).alias("day"), "kept")
            .groupBy("term", "day")
            .agg(F.count(F.lit(1)).alias("records"), F.count_if(F.col("kept")).alias("with_music_link")))


def late_arrivals(feed: DataFrame, threshold_seconds: int = 600) -> DataFrame:
    """Records that arrived more than ``threshold_seconds`` after the post was created."""
    parsed = parse_feed(feed).where(F.col("is_object"))
    rows = parsed.select(*RECORD_KEY, "tweet_id", T.parse_created_at(F.col("created_at")).alias("created_ts"),
                         "received_at")
    rows = rows.withColumn("delay_seconds", T.seconds_between(F.col("received_at"), F.col("created_ts")))
    return distinct_records(rows.where(F.col("delay_seconds") > F.lit(float(threshold_seconds))))


def delivery_delays(feed: DataFrame) -> DataFrame:
    """Per record with a readable post time: UTC day of creation and delay in seconds."""
    parsed = parse_feed(feed).where(F.col("is_object"))
    rows = parsed.select(*RECORD_KEY, T.parse_created_at(F.col("created_at")).alias("created_ts"), "received_at")
    rows = distinct_records(rows.where(F.col("created_ts").isNotNull()))
    return rows.select(T.utc_day(F.col("created_ts")).alias("day"),
                       T.seconds_between(F.col("received_at"), F.col("created_ts")).alias("delay"))


def duplicate_deliveries(feed: DataFrame) -> DataFrame:
    """Posts carried by two or more records, with arrival span and payload variants.

    Each step is a grouped aggregation with map-side partial aggregation, so a
    post delivered very many times is collapsed before it is shuffled. Payloads
    are compared by their digests, so their text never leaves the scan.
    """
    parsed = parse_feed(feed).where(F.col("is_object") & F.col("tweet_id").isNotNull())
    rows = distinct_records(parsed.select(*RECORD_KEY, "tweet_id", "received_at", F.sha2("value", 256).alias("payload")))
    per_payload = (rows.groupBy("tweet_id", "payload")
                   .agg(F.count(F.lit(1)).alias("_n"), F.min("received_at").alias("_first"),
                        F.max("received_at").alias("_last")))
    return (per_payload.groupBy("tweet_id")
            .agg(F.sum("_n").alias("records"), F.min("_first").alias("first_received"),
                 F.max("_last").alias("last_received"), F.count(F.lit(1)).alias("distinct_payloads"))
            .where(F.col("records") >= 2))


def user_renames(feed: DataFrame) -> DataFrame:
    """Accounts (integer user.id) seen under two or more distinct handles."""
    parsed = parse_feed(feed).where(F.col("is_object"))
    rows = parsed.select(*RECORD_KEY, J.get_integer(F.col("_doc"), "$.user.id").alias("user_id"), "screen_name")
    rows = distinct_records(rows.where(F.col("user_id").isNotNull() & F.col("screen_name").isNotNull()))
    per_name = rows.groupBy("user_id", "screen_name").agg(F.count(F.lit(1)).alias("_n"))
    return (per_name.groupBy("user_id")
            .agg(F.sort_array(F.collect_list("screen_name")).alias("screen_names"),
                 F.sum("_n").alias("records"))
            .where(F.size("screen_names") >= 2))
