"""Readers for the landed tables of the collection service.

Tables are Parquet, one folder or file per table under a root path. Reading
through ``spark.read.parquet`` lets Catalyst push filters (run, source type,
kind) and column pruning into the scan, so a job that needs two columns of
the responses table never reads the bodies.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = [
    "crawl_runs", "ats_boards", "api_responses", "link_probes", "posting_state", "link_lists", "seed_lines",
    "backfill_responses", "posting_pay",
]


def table_path(root: str, name: str) -> str:
    for candidate in (f"{root}/{name}.parquet", f"{root}/{name}"):
        if "://" in root or os.path.exists(candidate):
            return candidate
    return f"{root}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "api_responses")


def boards(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ats_boards")


def probes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "link_probes")


def state(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "posting_state")


def runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "crawl_runs")


def link_lists(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "link_lists")


def seed_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "seed_lines")


def backfill(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "backfill_responses")


def pay(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "posting_pay")
