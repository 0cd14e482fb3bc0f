"""Indexing one search document per reading.

The document id is the reading's ``seq``, so a retried bulk request
replaces documents instead of duplicating them.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def search_documents(readings: DataFrame, index: str = "sensor") -> DataFrame:
    """index, doc_id (seq as text), document: compact JSON with id,
    epoch_s and vc in that order, vc null when missing."""
    doc = F.to_json(F.struct("id", "epoch_s", "vc"), {"ignoreNullFields": "false"})
    return readings.select(F.lit(index).alias("index"), F.col("seq").cast("string").alias("doc_id"), doc.alias("document"))


def bulk_body(rows: list[dict]) -> str:
    """The newline-delimited bulk request for a list of documents."""
    lines = []
    for r in rows:
        lines.append(json.dumps({"index": {"_index": r["index"], "_id": r["doc_id"]}}, separators=(",", ":")))
        lines.append(r["document"])
    return "\n".join(lines) + "\n"


def http_bulk_sender(hosts: list[str], timeout: float = 30.0) -> Callable[[], Callable[[str], Any]]:
    """A factory of bulk senders posting to the first reachable host."""

    def make():
        import urllib.request

        def send(body: str):
            last = None
            for h in hosts:
                req = urllib.request.Request(
                    h.rstrip("/") + "/_bulk",
                    data=body.encode("utf-8"),
                    headers={"Content-Type": "application/x-ndjson"},
                    method="POST",
                )
                try:
                    with urllib.request.urlopen(req, timeout=timeout) as resp:
                        return resp.read()
                except OSError as err:
                    last = err
            raise RuntimeError(f"no search host accepted the bulk request: {last}")

        return send

    return make


def check_reply(reply: Any) -> None:
    """Raise if the index rejected a document of a bulk request.

    An index answers a bulk request with success even if single documents
    fail; a failed task is retried by Spark, and ids make that harmless.
    """
    if not reply:
        return
    answer = json.loads(reply)
    if answer.get("errors"):
        results = [result for item in answer.get("items", []) for result in item.values()]
        failed = [r for r in results if r.get("error") or r.get("status", 200) >= 300]
        first = failed[0] if failed else answer
        raise RuntimeError(f"the search index rejected {len(failed)} documents, first: {first}")


def write_documents(docs: DataFrame, sender_factory: Callable[[], Callable[[str], Any]], batch_size: int = 1000) -> None:
    """Send documents in bulk requests of ``batch_size``, per partition."""

    def send(rows):
        sender = sender_factory()
        batch: list[dict] = []
        for r in rows:
            batch.append(r.asDict())
            if len(batch) >= batch_size:
                check_reply(sender(bulk_body(batch)))
                batch = []
        if batch:
            check_reply(sender(bulk_body(batch)))

    docs.foreachPartition(send)
