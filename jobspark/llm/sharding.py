"""Near-equal shards by size: sampled splitters, exact range totals, subdivided ranges.

A size-weighted sample of record keys gives quantile boundaries, which cut
the table into many ranges. Half of a record's weight is its share of the
bytes and half its share of the rows, so neither long texts nor very many
empty ones can overfill a range. The exact bytes of each
range then say where its records lie on the line of all bytes, and a range
that crosses a shard boundary, or holds more than its share, is subdivided
at the record where the boundary falls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobspark.llm.common import read_documents, saved, stored

#: Ranges that the splitters cut, a power of two, and keys sampled for each.
RANGES = 1024
SAMPLES_PER_RANGE = 16


def _range_of(key: Column, splitters: list[str]) -> Column:
    """The number of sorted ``splitters`` at or below ``key``, by binary search."""
    if not splitters:
        return F.lit(0)
    held = F.split(F.lit(",".join(splitters)), ",")
    steps = [1 << k for k in reversed(range(len(splitters).bit_length()))]
    at = F.lit(0)
    return F.aggregate(
        F.array(*map(F.lit, steps)), at,
        lambda pos, step: F.when((pos + step <= len(splitters)) & (F.get(held, pos + step - 1) <= key), pos + step)
        .otherwise(pos))


def range_splitters(rows: DataFrame, total: int, number_of_rows: int, ranges: int) -> list[str]:
    """Sorted keys that cut ``rows`` (key, size, text_crc32) into at most ``ranges`` ranges of like bytes and rows."""
    weight = (F.col("size") + total / max(number_of_rows, 1)) / 2
    # The chance of a draw follows the record's weight; its randomness is a hash, so a lost task draws the same again.
    draw = F.pmod(F.xxhash64("key", "text_crc32"), F.lit(1 << 30)) / float(1 << 30)
    drawn = rows.where(draw * total < weight * ranges * SAMPLES_PER_RANGE).select("key")
    cuts = drawn.select("key", F.ntile(ranges).over(Window.orderBy("key")).alias("part"))
    firsts = cuts.groupBy("part").agg(F.min("key").alias("key")).orderBy("key").collect()
    return sorted({r["key"] for r in firsts[1:]})


def shard_by_bytes(docs: DataFrame, shards: int = 8, ranges: int = RANGES) -> DataFrame:
    """Assign every row of ``docs`` (doc_id, text) to one of ``shards`` shards of near-equal bytes.

    A record's size is its UTF-8 bytes plus 1, so null and empty texts count
    too. Records are ordered by a hash of their text, then doc_id: equal
    texts lie side by side and share a shard unless a boundary must cut
    their group. Returns doc_id, size, text_crc32, shard and slot, the
    record's gapless place in its shard. Shard sizes differ by less than the
    largest record or two. Repeated rows each get a place, an empty table
    gives an empty one, and other columns are not read.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    number = F.lpad(F.hex(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1))), 16, "0")
    rows = saved(docs.select(
        "doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.concat(F.lpad(F.hex(F.xxhash64(text)), 16, "0"), number).alias("key")))

    total, number_of_rows = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    splitters = range_splitters(rows, total, number_of_rows, ranges)
    placed = stored(rows.withColumn("range", _range_of(F.col("key"), splitters)))

    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = placed.groupBy("range").agg(F.sum("size").alias("bytes"))
    starts = sums.select("range", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("range_start"))
    inside = Window.partitionBy("range").orderBy("key").rowsBetween(Window.unboundedPreceding, 0)
    # A record belongs to the shard that holds the middle of its bytes.
    middle = F.col("range_start") + F.sum("size").over(inside) - F.col("size") / 2
    dealt = placed.join(starts, "range").withColumn(
        "shard", F.least(F.floor(middle * shards / F.lit(max(total, 1))), F.lit(shards - 1)).cast("int"))

    counts = dealt.groupBy("shard", "range").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    rank = F.row_number().over(Window.partitionBy("range", "shard").orderBy("key"))
    return dealt.withColumn("rank", rank).join(offsets, ["shard", "range"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("rank") - 1).cast("long").alias("slot"))


def shard_report(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of near-equal bytes."""
    return shard_by_bytes(read_documents(spark, folder)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
