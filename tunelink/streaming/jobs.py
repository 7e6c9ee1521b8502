"""Long-running jobs of the share tracker, as Structured Streaming queries.

* ``start_feed_ingest``: filter the landed feed to posts that share a music
  link and publish their untouched payloads to the share topic; records that
  are not usable posts go to a quarantine folder; the stream never stops on a
  bad record.
* ``start_archive``: every trigger, archive the topic's raw payloads, enrich
  them and append song, playlist and album rows to CSV folders and database
  tables; every output is attempted and reported on its own.
* ``start_index``: a second subscriber that indexes each record twice, raw and
  as its share document.
* ``start_share_totals``, ``start_hourly_windows``, ``start_user_sessions``
  and ``start_dedup_tweets``: stateful views kept up to date as records flow.

Each query keeps its progress in its own checkpoint folder, so a stopped job
resumes after its last completed batch. File outputs are written per batch into
``batch_id=N`` folders that a redone batch overwrites.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tunelink.functions import times as T
from tunelink.operators import feed as FD
from tunelink.operators import shares as SH
from tunelink.schemas import CATEGORIES, SHARE_COLUMNS, category_columns
from tunelink.sinks import outputs as O
from tunelink.streaming.sources import dedup_records

log = logging.getLogger(__name__)

TOPIC_COLUMNS = ["feed_partition", "feed_offset", "received_at", "value"]


def _with_trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"processingTime": "5 seconds"}))


# ---------------------------------------------------------------- ingest


def start_feed_ingest(feed_stream: DataFrame, topic: O.TopicTarget, checkpoint: str,
                      trigger: dict | None = None, repeats: bool = True) -> StreamingQuery:
    """Publish the payloads of posts kept for the share topic, unchanged and without key."""
    records = dedup_records(feed_stream, repeats)
    parsed = FD.parse_feed(records)
    kept = parsed.where(FD.is_kept_for_topic(parsed)).select(*TOPIC_COLUMNS)
    if topic.kafka_options:
        writer = (kept.select("value").writeStream.format("kafka").options(**topic.kafka_options)
                  .option("topic", topic.topic))
        return _with_trigger(writer.option("checkpointLocation", checkpoint), trigger).start()
    writer = kept.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    return _with_trigger(writer, trigger).start(topic.folder)


def start_feed_quarantine(feed_stream: DataFrame, folder: str, checkpoint: str,
                          trigger: dict | None = None, repeats: bool = True) -> StreamingQuery:
    """Append records that are not usable posts, with their reason, to their own output."""
    records = dedup_records(feed_stream, repeats)
    parsed = FD.parse_feed(records)
    flagged = (parsed.withColumn("reason", FD.quarantine_reason(parsed)).where(F.col("reason").isNotNull())
               .select("feed_partition", "feed_offset", "received_at", "reason", "value"))
    writer = flagged.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    return _with_trigger(writer, trigger).start(folder)


def start_feed_records(feed_stream: DataFrame, folder: str, checkpoint: str,
                       trigger: dict | None = None, repeats: bool = True) -> StreamingQuery:
    """Each delivered record once, without the stream envelope."""
    records = dedup_records(feed_stream, repeats).select("feed_partition", "feed_offset", "value")
    writer = records.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    return _with_trigger(writer, trigger).start(folder)


# ---------------------------------------------------------------- archive


@dataclass
class ArchiveOutputs:
    """Where the archive job writes.

    ``raw`` receives payloads as JSON lines, ``csv`` one folder per category,
    ``curated`` the category rows as Parquet (all twelve columns, lossless),
    ``report`` one row per batch and output. ``jdbc`` maps a category to its
    database table. ``fail_on`` names outputs to fail on purpose (for drills of
    the isolation between outputs), from batch ``fail_from`` on.

    With ``missed``, what an output fails to take is kept there, and offered
    again with every later batch and by ``deliver_missed``. ``write`` performs
    one write, given the output's name, the rows and the writer; drills replace
    it to fail midway.
    """
    raw: str
    csv: str
    curated: str
    report: str
    jdbc: dict[str, O.JdbcTarget] = field(default_factory=dict)
    fail_on: tuple[str, ...] = ()
    fail_from: int = 0
    missed: str | None = None
    write: Callable[[str, DataFrame, Callable[[DataFrame], None]], None] = lambda name, rows, writer: writer(rows)

    def writer(self, name: str, batch_id: int) -> Callable[[DataFrame], None]:
        """What writes a batch's rows to the output; a file output replaces what an earlier try left of the batch."""
        if name == "raw_json":
            return lambda rows: O.write_raw_json(rows, self.raw, batch_id)
        if name == "curated":
            return lambda rows: O.write_parquet(rows, self.curated, batch_id)
        category, _, kind = name.rpartition("_")
        if kind == "db":
            return self.jdbc[category].append
        return lambda rows: O.write_category_csv(rows, f"{self.csv}/{category}", batch_id)


MISSED_SCHEMA = "output STRING, batch_id BIGINT, delivered BOOLEAN, error STRING"


def _note(spark: SparkSession, outputs: ArchiveOutputs, name: str, batch_id: int, delivered: bool, error: str | None = None) -> None:
    """Append to the log of missed outputs."""
    spark.createDataFrame([(name, batch_id, delivered, error)], MISSED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{outputs.missed}/log")


def _keep_missed(rows: DataFrame, outputs: ArchiveOutputs, name: str, batch_id: int, error: str) -> None:
    """Keep a batch's rows for an output that failed. They are noted once they are stored whole."""
    O.write_parquet(rows, f"{outputs.missed}/{name}", batch_id)
    _note(rows.sparkSession, outputs, name, batch_id, False, error)


def still_missed(spark: SparkSession, outputs: ArchiveOutputs) -> DataFrame:
    """The outputs and batches that failed and were not delivered since, with their first error."""
    try:
        log_df = spark.read.schema(MISSED_SCHEMA).parquet(f"{outputs.missed}/log")
    except AnalysisException:  # nothing was ever missed
        return spark.createDataFrame([], "output STRING, batch_id BIGINT, error STRING")
    return (log_df.groupBy("output", "batch_id").agg(F.max("delivered").alias("_delivered"), F.min("error").alias("error"))
            .where(~F.col("_delivered")).drop("_delivered"))


def deliver_missed(spark: SparkSession, outputs: ArchiveOutputs) -> int:
    """Offer every output what it missed, oldest batch first; returns how many batches of outputs are still missing.

    Run it after the last batch too, or on a schedule if batches are rare. A stop
    between a write and its note repeats that write, which replaces the files.
    """
    left = 0
    for name, batch_id, _ in still_missed(spark, outputs).orderBy("batch_id", "output").collect():  # failures, not rows
        try:
            outputs.write(name, spark.read.parquet(f"{outputs.missed}/{name}/batch_id={batch_id}"), outputs.writer(name, batch_id))
            _note(spark, outputs, name, batch_id, True)
        except Exception as exc:
            left += 1
            log.warning("output %s still fails for batch %s: %s", name, batch_id, exc)
    return left


def enrich_topic_batch(batch: DataFrame, metadata: DataFrame) -> DataFrame:
    """Enrich one batch of topic records (one row per record, repeated deliveries collapsed)."""
    return SH.enrich(SH.kept_share_inputs(FD.parse_feed(batch)), metadata, FD.RECORD_KEY)


def kept_payloads(batch: DataFrame, enriched: DataFrame) -> DataFrame:
    """The payloads (``value``) of a batch's enriched records, once per record.

    They are taken from the batch again, so that the lookup of pages, where one
    link may have a tenth of all records, moves and keeps no payload.
    """
    kept = enriched.select(*[F.col(c).alias(f"_kept_{c}") for c in FD.RECORD_KEY])
    same = [F.col(c).eqNullSafe(F.col(f"_kept_{c}")) for c in FD.RECORD_KEY]
    return FD.distinct_records(batch.join(kept, same, "left_semi"), [*FD.RECORD_KEY, "value"]).select("value")


def _written_outputs(spark, report: str, batch_id: int) -> dict[str, int]:
    """Rows of each output that an earlier try of the batch reported as written."""
    try:
        stored = spark.read.parquet(f"{report}/batch_id={batch_id}")
    except AnalysisException:  # the batch is new
        return {}
    return {r["output"]: r["rows"] for r in stored.where("error is null").select("output", "rows").collect()}


def write_archive_outputs(payloads: DataFrame | None, rows: DataFrame, outputs: ArchiveOutputs, batch_id: int,
                          on_error: str = "raise", counts: dict[str, int] | None = None
                          ) -> list[tuple[int, str, int, str | None]]:
    """Write one batch to every archive output and report (batch, output, rows, error).

    ``payloads`` (column ``value``) go to the raw output, ``rows`` (category rows)
    to the curated table, the CSV folders and the database tables. Outputs with
    no rows are skipped; a failing output does not stop the others. With
    ``on_error="raise"`` the batch fails after every output was attempted, so
    the stream redoes it; with ``"continue"`` the failure is only reported.
    An output that an earlier try of the same batch has written is left alone,
    so database rows are not appended twice.
    ``counts`` (rows per output, as from ``sink_row_counts``) saves recounting.
    """
    spark = rows.sparkSession
    if counts is None:
        counts = {r["category"]: r["n"] for r in rows.groupBy("category").agg(F.count(F.lit(1)).alias("n")).collect()}
        counts["raw_json"] = payloads.count() if payloads is not None else 0
    report: list[tuple[int, str, int, str | None]] = []
    written = _written_outputs(spark, outputs.report, batch_id)

    def attempt(name: str, n: int, output_rows: DataFrame) -> None:
        if n == 0:
            return
        if name in written:
            report.append((batch_id, name, written[name], None))
            return
        try:
            if name in outputs.fail_on and batch_id >= outputs.fail_from:
                raise RuntimeError(f"output {name} is switched off for this run")
            outputs.write(name, output_rows, outputs.writer(name, batch_id))
            report.append((batch_id, name, n, None))
        except Exception as exc:
            log.warning("archive batch %s: output %s failed: %s", batch_id, name, exc)
            error = f"{type(exc).__name__}: {exc}"
            report.append((batch_id, name, 0, error))
            if outputs.missed and on_error == "continue":
                _keep_missed(output_rows, outputs, name, batch_id, error)

    if payloads is not None:
        attempt("raw_json", counts.get("raw_json", 0), payloads)
    attempt("curated", sum(counts.get(name, 0) for name, _, _ in CATEGORIES), rows)
    for name, _, _ in CATEGORIES:
        category = rows.where(F.col("category") == name).select(*category_columns(name))
        for output in (f"{name}_csv", *([f"{name}_db"] if name in outputs.jdbc else [])):
            attempt(output, counts.get(name, 0), category)
    report_df = spark.createDataFrame(report, "batch_id BIGINT, output STRING, rows BIGINT, error STRING")
    O.write_parquet(report_df, outputs.report, batch_id)
    failed = [r for r in report if r[3] is not None]
    if failed and on_error == "raise":
        raise RuntimeError(f"archive batch {batch_id}: {len(failed)} output(s) failed: "
                           + ", ".join(r[1] for r in failed))
    return report


def archive_batch_writer(metadata: DataFrame, outputs: ArchiveOutputs, on_error: str = "continue"
                         ) -> Callable[[DataFrame, int], None]:
    """The per-batch function of the archive job (for ``foreachBatch``).

    The batch is enriched once and kept in memory, without its payloads; one
    aggregate gives the row count of every output, which skips an empty batch
    and empty outputs.
    """
    from tunelink.operators.metrics import sink_row_counts

    def process(batch: DataFrame, batch_id: int) -> None:
        if outputs.missed:
            deliver_missed(batch.sparkSession, outputs)
        enriched = enrich_topic_batch(batch, metadata).persist()
        try:
            counts = {r["target"]: r["rows"] for r in sink_row_counts(enriched).collect()}
            if counts.get("raw_json", 0) == 0:
                return
            counts.update({name: counts.get(f"{name}_csv", 0) for name, _, _ in CATEGORIES})
            rows = SH.category_rows(enriched, extra=("feed_partition", "feed_offset"))
            write_archive_outputs(kept_payloads(batch, enriched), rows, outputs, batch_id, on_error, counts)
        finally:
            enriched.unpersist()

    return process


def start_archive(topic_stream: DataFrame, metadata: DataFrame, outputs: ArchiveOutputs, checkpoint: str,
                  trigger: dict | None = None, on_error: str = "continue") -> StreamingQuery:
    """Archive, enrich and route every batch of the share topic."""
    writer = (topic_stream.writeStream.foreachBatch(archive_batch_writer(metadata, outputs, on_error))
              .option("checkpointLocation", checkpoint))
    return _with_trigger(writer, trigger).start()


# ---------------------------------------------------------------- index


def index_documents(batch: DataFrame, metadata: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(raw documents, share documents) of a batch, each with a deterministic ``doc_id``."""
    records = batch.dropDuplicates(FD.RECORD_KEY)
    doc_id = F.concat_ws("-", F.col("feed_partition").cast("string"), F.col("feed_offset").cast("string"))
    raw = records.select(doc_id.alias("doc_id"), "feed_partition", "feed_offset", F.col("value").alias("doc"))
    shares = SH.share_docs(enrich_topic_batch(records, metadata)).select(doc_id.alias("doc_id"), "*")
    return raw, shares


def start_index(topic_stream: DataFrame, metadata: DataFrame, raw_index: O.SearchIndexTarget,
                share_index: O.SearchIndexTarget, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Index each topic record raw, then as its share document, with its own progress."""

    def process(batch: DataFrame, batch_id: int) -> None:
        raw, shares = index_documents(batch, metadata)
        errors = []
        for target, docs in ((raw_index, raw), (share_index, shares)):
            try:
                target.write(docs, batch_id)
            except Exception as exc:
                errors.append(f"{target.index}: {exc}")
                log.warning("index batch %s: %s failed: %s", batch_id, target.index, exc)
        if errors:
            raise RuntimeError("; ".join(errors))

    writer = topic_stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return _with_trigger(writer, trigger).start()


# ---------------------------------------------------------------- stateful views


def share_rows_stream(topic_stream: DataFrame, metadata: DataFrame) -> DataFrame:
    """Category rows of the topic stream (stateless: parse, stream-static lookup, route)."""
    inputs = FD.parse_feed(topic_stream)
    inputs = SH.post_share_fields(inputs.where(FD.is_kept_for_topic(inputs)))
    inputs = inputs.select(*FD.RECORD_KEY, "received_at", *SH.ENRICH_INPUT_COLUMNS)
    return SH.category_rows(SH.enrich(inputs, metadata, FD.RECORD_KEY), extra=("feed_partition", "feed_offset"))


def _overwrite_each_batch(folder: str) -> Callable[[DataFrame, int], None]:
    def process(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(folder)
    return process


def _append_changes(folder: str) -> Callable[[DataFrame, int], None]:
    def process(batch: DataFrame, batch_id: int) -> None:
        O.write_parquet(batch.withColumn("_batch_id", F.lit(batch_id).cast("bigint")), folder, batch_id)
    return process


def start_share_totals(rows: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None
                       ) -> tuple[StreamingQuery, StreamingQuery]:
    """Running shares per category (update mode); distinct sharers via de-duplicated (category, user)."""
    shares = rows.groupBy("category").agg(F.count(F.lit(1)).alias("shares"))
    writer = shares.writeStream.outputMode("update").foreachBatch(_append_changes(f"{folder}/shares"))
    q1 = _with_trigger(writer.option("checkpointLocation", f"{checkpoint}/shares"), trigger).start()
    users = (rows.where(F.col("screen_name").isNotNull()).dropDuplicates(["category", "screen_name"])
             .groupBy("category").agg(F.count(F.lit(1)).alias("users")))
    writer = users.writeStream.outputMode("update").foreachBatch(_append_changes(f"{folder}/users"))
    q2 = _with_trigger(writer.option("checkpointLocation", f"{checkpoint}/users"), trigger).start()
    return q1, q2


def read_latest(spark: SparkSession, folder: str, key: list[str]) -> DataFrame:
    """Latest version per key of an update-mode change log written by ``_append_changes``."""
    from pyspark.sql import Window
    log_df = spark.read.parquet(f"{folder}/batch_id=*")
    latest = F.row_number().over(Window.partitionBy(*key).orderBy(F.col("_batch_id").desc()))
    return log_df.withColumn("_r", latest).where(F.col("_r") == 1).drop("_r", "_batch_id")


def start_hourly_windows(rows: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Shares per UTC hour of post time and category; late posts still count in their hour.

    The state holds one row per (hour, category) ever seen, which grows with
    the time span, not with the feed, so no watermark drops late posts.
    """
    dated = rows.withColumn("created_ts", T.parse_created_at(F.col("created_at"))).where(F.col("created_ts").isNotNull())
    counts = dated.groupBy(F.window("created_ts", "1 hour"), "category").agg(F.count(F.lit(1)).alias("shares"))
    out = counts.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                        "category", "shares")
    writer = out.writeStream.outputMode("update").foreachBatch(_append_changes(folder))
    return _with_trigger(writer.option("checkpointLocation", checkpoint), trigger).start()


def start_dedup_tweets(feed_stream: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None,
                       repeats: bool = True) -> StreamingQuery:
    """One row per post id: its first delivery (by arrival, then partition, offset) and delivery count."""
    records = dedup_records(feed_stream, repeats)
    parsed = FD.parse_feed(records).where(F.col("is_object") & F.col("tweet_id").isNotNull())
    first = F.min(F.struct("received_at", "feed_partition", "feed_offset", "value"))
    per_tweet = (parsed.groupBy("tweet_id")
                 .agg(first.alias("_first"), F.count(F.lit(1)).alias("deliveries"))
                 .select("tweet_id", "_first.feed_partition", "_first.feed_offset", "_first.received_at",
                         "deliveries", "_first.value"))
    writer = per_tweet.writeStream.outputMode("update").foreachBatch(_append_changes(folder))
    return _with_trigger(writer.option("checkpointLocation", checkpoint), trigger).start()


SESSION_GAP = "30 minutes 1 microsecond"


def start_user_sessions(rows: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None,
                        watermark: str | None = None) -> StreamingQuery:
    """Listening sessions per user with session windows (a gap of exactly 30 minutes continues).

    With a ``watermark`` (post time) sessions are appended once it passes their
    end, so posts up to that late still land in their session and the state
    stays bounded. Without one, the full session table is kept and rewritten
    every batch, which always equals the batch result.
    """
    dated = (rows.withColumn("created_ts", T.parse_created_at(F.col("created_at")))
             .where(F.col("created_ts").isNotNull() & F.col("screen_name").isNotNull()))
    if watermark:
        dated = dated.withWatermark("created_ts", watermark)
    sessions = (dated.groupBy("screen_name", F.session_window("created_ts", SESSION_GAP))
                .agg(F.min("created_ts").alias("session_start"), F.max("created_ts").alias("session_end"),
                     F.count(F.lit(1)).alias("shares"),
                     F.count_if(F.col("category") == "song").alias("songs"),
                     F.count_if(F.col("category") == "playlist").alias("playlists"),
                     F.count_if(F.col("category") == "album").alias("albums"))
                .drop("session_window"))
    if watermark:
        writer = sessions.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint)
        return _with_trigger(writer, trigger).start(folder)
    writer = (sessions.writeStream.outputMode("complete").foreachBatch(_overwrite_each_batch(folder))
              .option("checkpointLocation", checkpoint))
    return _with_trigger(writer, trigger).start()


__all__ = ["ArchiveOutputs", "start_feed_ingest", "start_feed_quarantine", "start_feed_records", "start_archive",
           "start_index", "start_share_totals", "start_hourly_windows", "start_dedup_tweets", "start_user_sessions",
           "share_rows_stream", "read_latest", "enrich_topic_batch", "index_documents", "SHARE_COLUMNS"]
