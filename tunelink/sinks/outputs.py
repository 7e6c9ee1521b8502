"""Writers for the archive and index jobs.

File outputs are written per stream batch into ``batch_id=N`` folders that a
redone batch overwrites, so a replayed batch adds nothing. Database and
search-index outputs are append-only and therefore at-least-once; the index
writer uses deterministic document ids so a replay overwrites its documents.
"""

from __future__ import annotations

import json
import time
import urllib.request
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REFUSED_SCHEMA = "doc_id STRING, status INT, error STRING, doc STRING"
BUSY_STATUSES, BUSY_ATTEMPTS = (429, 503), 4


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def write_raw_json(payloads: DataFrame, root: str, batch_id: int) -> None:
    """Raw payloads as JSON lines, one record per line.

    JSON strings cannot hold raw line breaks, so the line breaks of a
    pretty-printed payload sit between tokens and become spaces; every other
    byte is kept.
    """
    line = F.regexp_replace(F.col("value"), r"[\r\n]", " ")
    payloads.select(line.alias("value")).write.mode("overwrite").text(batch_folder(root, batch_id))


def write_category_csv(rows: DataFrame, root: str, batch_id: int) -> None:
    """';'-separated CSV with a header, values that need it quoted (multi-line safe)."""
    (rows.write.mode("overwrite").option("header", "true").option("sep", ";")
     .option("quoteAll", "false").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(batch_folder(root, batch_id)))


def read_category_csv(spark, root: str, schema: str) -> DataFrame:
    return (spark.read.option("header", "true").option("sep", ";").option("escape", '"')
            .option("multiLine", "true").schema(schema).csv(f"{root.rstrip('/')}/batch_id=*"))


def write_parquet(rows: DataFrame, root: str, batch_id: int) -> None:
    rows.write.mode("overwrite").parquet(batch_folder(root, batch_id))


@dataclass
class JdbcTarget:
    """A database table appended to with Spark's JDBC writer."""
    url: str
    table: str
    properties: dict[str, str] = field(default_factory=dict)

    def append(self, rows: DataFrame) -> None:
        rows.write.mode("append").jdbc(self.url, self.table, properties=dict(self.properties))


@dataclass
class SearchIndexTarget:
    """A search index fed with bulk requests, one connection per partition.

    ``endpoint`` is the base URL of a search service with a ``_bulk`` API. When
    it is None the documents go to ``folder`` as a Parquet table of
    (doc_id, doc) instead, which is also how the jobs are tested offline.

    Documents that the service refuses are kept below ``folder`` with the reason
    (see ``read_refused``), and the others are indexed. ``post`` sends a request
    and returns the service's reply; one that fails as a whole raises.
    """
    index: str
    endpoint: str | None = None
    folder: str | None = None
    batch_size: int = 500
    timeout_seconds: float = 30.0
    post: Callable[[str, bytes, float], dict] | None = None

    def write(self, docs: DataFrame, batch_id: int) -> None:
        if self.endpoint is None:
            write_parquet(docs, f"{self.folder}/{self.index}", batch_id)
            return
        if self.folder is None:
            raise ValueError(f"index {self.index}: name a folder for documents that the service refuses")
        endpoint, index, size, timeout, post = self.endpoint.rstrip("/"), self.index, self.batch_size, self.timeout_seconds, self.post

        def send(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
            kinds = pa.schema({"doc_id": pa.string(), "status": pa.int32(), "error": pa.string(), "doc": pa.string()})
            for batch in batches:
                refused = _bulk_send(batch.to_pylist(), endpoint, index, size, timeout, post)
                yield pa.RecordBatch.from_pylist([dict(zip(kinds.names, row)) for row in refused], schema=kinds)

        write_parquet(docs.select("doc_id", "doc").mapInArrow(send, REFUSED_SCHEMA), self._refused, batch_id)

    @property
    def _refused(self) -> str:
        return f"{self.folder}/{self.index}_refused"

    def read_refused(self, spark: SparkSession) -> DataFrame:
        """The documents that the service refused: ``doc_id``, HTTP ``status``, ``error`` and ``doc``."""
        return spark.read.schema(REFUSED_SCHEMA).parquet(f"{self._refused}/batch_id=*")


def _bulk_send(rows: Iterable, endpoint: str, index: str, batch_size: int, timeout: float,
               post: Callable[[str, bytes, float], dict] | None = None) -> list[tuple[str, int, str, str]]:
    """Send (doc_id, doc) rows as ``_bulk`` index actions in chunks of ``batch_size``; return those that were refused.

    The protocol takes one line per document, so the line breaks between the
    tokens of a pretty-printed one become spaces. Documents that the service was
    too busy for are sent again, ``BUSY_ATTEMPTS`` times in all.
    """
    send, rows, refused = post or _http_post, iter(rows), []
    while chunk := {row["doc_id"]: row["doc"] for row in islice(rows, batch_size)}:
        for attempt in range(1, BUSY_ATTEMPTS + 1):
            lines = [line for doc_id, doc in chunk.items()
                     for line in (json.dumps({"index": {"_index": index, "_id": doc_id}}), doc.replace("\r", " ").replace("\n", " "))]
            reply = send(f"{endpoint}/_bulk", ("\n".join(lines) + "\n").encode("utf-8"), timeout) or {}
            results = [item["index"] for item in reply.get("items", [])] if reply.get("errors") else []
            failed = [r for r in results if r["status"] >= 300]
            busy = {r["_id"] for r in failed if r["status"] in BUSY_STATUSES} if attempt < BUSY_ATTEMPTS else set()
            refused += [(r["_id"], r["status"], json.dumps(r.get("error")), chunk[r["_id"]]) for r in failed if r["_id"] not in busy]
            chunk = {doc_id: doc for doc_id, doc in chunk.items() if doc_id in busy}
            if not chunk:
                break
            time.sleep(attempt)
    return refused


def _http_post(url: str, body: bytes, timeout: float) -> dict:
    request = urllib.request.Request(url, data=body, method="POST",
                                     headers={"Content-Type": "application/x-ndjson"})
    with urllib.request.urlopen(request, timeout=timeout) as response:
        return json.loads(response.read() or b"{}")


@dataclass
class TopicTarget:
    """The share topic: a Kafka topic, or a Parquet folder standing in for it offline."""
    topic: str
    kafka_options: dict[str, str] | None = None
    folder: str | None = None
