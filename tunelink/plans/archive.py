"""Queries over the raw archive written by earlier runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunelink.operators import archive as AR
from tunelink.operators import pages as PG
from tunelink.operators import shares as SH
from tunelink.session import run_folder
from tunelink.sources.tables import read_archive_spread, read_pages_spread
from tunelink.streaming.jobs import ArchiveOutputs, write_archive_outputs
from tunelink.plans.streams import ARCHIVE_COLUMNS


def archive_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return AR.archive_schema(read_archive_spread(spark, data_dir))


def archive_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return AR.archive_quarantine(read_archive_spread(spark, data_dir))


def archive_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the archive into a new folder (the stored archive is left as it is) and return it."""
    folder = f"{run_folder(spark, 'archive_dedup')}/compacted"
    AR.archive_dedup(read_archive_spread(spark, data_dir)).write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)


def backfill_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song, playlist and album rows rebuilt from every stored archive line."""
    metadata = PG.page_metadata_from_log(read_pages_spread(spark, data_dir))
    enriched = SH.enrich(AR.backfill_inputs(read_archive_spread(spark, data_dir)), metadata, AR.ARCHIVE_KEY)
    return SH.category_rows(enriched)


def archive_backfill(spark: SparkSession, data_dir: str, jdbc: dict | None = None) -> DataFrame:
    """Rebuild category rows from the archive and append them to the archive outputs."""
    run = run_folder(spark, "archive_backfill")
    outputs = ArchiveOutputs(raw=f"{run}/raw", csv=f"{run}/csv", curated=f"{run}/curated",
                             report=f"{run}/report", jdbc=jdbc or {})
    # Stored once: every output reads the rows again.
    backfill_rows(spark, data_dir).write.parquet(f"{run}/rows")
    write_archive_outputs(None, spark.read.parquet(f"{run}/rows"), outputs, batch_id=0)
    return spark.read.parquet(f"{outputs.curated}/batch_id=*").select(*ARCHIVE_COLUMNS)


def archive_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw archive as a typed table with the union schema of all stored lines."""
    return AR.json_table(read_archive_spread(spark, data_dir))
