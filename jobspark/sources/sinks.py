"""Writers for exports."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_postings_jsonl(postings: DataFrame, path: str) -> None:
    """Overwrite a UTF-8 JSON Lines export, keeping null fields and non-ASCII text as is."""
    (
        postings.write.mode("overwrite")
        .option("ignoreNullFields", "false")
        .option("encoding", "UTF-8")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .json(path)
    )
