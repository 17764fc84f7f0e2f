"""Shards of bounded size by extendible hashing.

Every row has a hash, and a shard is a prefix of its bits. Only a shard that is
over its byte limit is split on another bit, until all fit. All steps are
DataFrame operations. The directory, which says for each prefix how deep its
shard lies, has a few rows per shard and is joined like any other table.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.sources.scratch import written

HASH_BITS, SPARE_BITS = 60, 4


def _prefix(bits: str, width: int, depth: Column | int) -> Column:
    """The first ``depth`` of ``width`` bits."""
    return F.call_function("shiftrightunsigned", F.col(bits), (F.lit(width) - depth).cast("int"))


def _directory(rows: DataFrame, start: int, stop: int, limit: int) -> DataFrame:
    """For each ``stop``-bit prefix in use: its shard's depth, prefix, bytes and whether it can't be split.

    The depth is null where even ``stop`` bits leave a shard over ``limit``.
    """
    sums = F.sum("bytes").alias("bytes"), F.min("low").alias("low"), F.max("high").alias("high")
    cells = rows.select(_prefix("_bits", HASH_BITS, stop).alias("_cell"), "bytes", F.col("_bits").alias("low"), F.col("_bits").alias("high"))
    cells = cells.groupBy("_cell").agg(*sums)
    levels = cells.withColumn("_depth", F.explode(F.sequence(F.lit(start), F.lit(stop))))
    levels = levels.withColumn("_prefix", _prefix("_cell", stop, F.col("_depth")))
    fits = levels.groupBy("_depth", "_prefix").agg(*sums).where((F.col("bytes") <= limit) | (F.col("low") == F.col("high")))
    found = levels.select("_cell", "_depth", "_prefix").join(fits, ["_depth", "_prefix"]).groupBy("_cell").agg(
        F.min(F.struct("_depth", "_prefix", F.col("bytes").alias("shard_bytes"))).alias("leaf")
    )
    return cells.select("_cell").join(found, "_cell", "left").select("_cell", "leaf.*")


def _hashed(df: DataFrame, keys: list[str], size: Column) -> DataFrame:
    return df.withColumns({"bytes": F.coalesce(size, F.lit(0)).cast("long"), "_bits": F.xxhash64(*keys).bitwiseAND(F.lit((1 << HASH_BITS) - 1))})


def shard_directory(df: DataFrame, keys: list[str], size: Column, limit: int) -> DataFrame:
    """One row per shard: the depth and prefix of its bits, its first and last hash, its name and ``shard_bytes``.

    Only the hash and size of each row are read again when shards split, and the
    directory is written, so that Spark knows how large it is when it joins it.
    """
    open_rows = written(_hashed(df, keys, size).select("_bits", "bytes"), "row-sizes")
    total = open_rows.agg(F.sum("bytes")).first()[0] or 0
    start, stop = 0, min(HASH_BITS, max(0, math.ceil(math.log2(max(total, 1) / limit))) + SPARE_BITS)
    leaves: list[DataFrame] = []
    while True:
        cells = written(_directory(open_rows, start, stop, limit), "shard-cells")
        leaves.append(cells.where("_depth is not null").select("_depth", "_prefix", "shard_bytes").distinct())
        deeper = cells.where("_depth is null").select("_cell")
        if stop == HASH_BITS or deeper.isEmpty():
            break
        open_rows = open_rows.withColumn("_cell", _prefix("_bits", HASH_BITS, stop)).join(deeper, "_cell", "left_semi").drop("_cell")
        start, stop = stop, min(HASH_BITS, stop + 2 * SPARE_BITS)
    path = F.when(F.col("_depth") > 0, F.lpad(F.bin("_prefix"), F.col("_depth"), F.lit("0"))).otherwise("")
    hashes = F.call_function("shiftleft", F.lit(1).cast("long"), (F.lit(HASH_BITS) - F.col("_depth")).cast("int"))
    shards = reduce(DataFrame.unionByName, leaves).withColumns({"shard": F.concat(F.lit("s"), path), "_first": F.col("_prefix") * hashes})
    return written(shards.withColumn("_last", F.col("_first") + hashes - 1), "shard-directory")


def with_shards(df: DataFrame, keys: list[str], size: Column, limit: int, directory: DataFrame | None = None) -> DataFrame:
    """``df`` with ``bytes``, the row's ``size``, and its ``shard`` and ``shard_bytes``.

    Columns of these names are replaced. ``directory`` is computed if not given.

    ``shard`` is ``s`` and the bits of the prefix. The rows of a shard have at
    most ``limit`` bytes together; a single row over the limit is a shard of its
    own. Rows equal in all ``keys`` have one hash. If they don't fit together,
    each task deals its share of them into parts that do, named after the task.
    Nulls are hashed like other values, and a null size counts as 0.
    """
    names = [c for c in df.columns if c not in ("bytes", "shard", "shard_bytes")]
    directory = directory or shard_directory(df, keys, size, limit)
    depth, n_over = directory.agg(F.min("_depth"), F.count_if(F.col("shard_bytes") > limit)).first()
    # Rows and shards meet on the bits that all shards have; the range of hashes picks one of the few that share them.
    known = directory.select(_prefix("_first", HASH_BITS, depth or 0).alias("_common"), "_first", "_last", "shard", "shard_bytes")
    placed = _hashed(df, keys, size).select(*names, "bytes", "_bits", _prefix("_bits", HASH_BITS, depth or 0).alias("_common"))
    placed = placed.join(known, "_common").where("_bits between _first and _last").drop("_common", "_first", "_last")
    if n_over:
        over = F.col("shard_bytes") > limit
        placed = placed.where(~over).unionByName(_dealt(placed.where(over), limit))
    return placed.select(*names, "bytes", "shard", "shard_bytes")


def _dealt(rows: DataFrame, limit: int) -> DataFrame:
    """Rows of shards that no bit can split, in parts of at most ``limit`` bytes or one row."""
    rows = rows.withColumn("_task", F.spark_partition_id())
    most = Window.partitionBy("_bits", "_task")
    number = F.row_number().over(most.orderBy("bytes")) - 1
    part = F.floor(number / F.greatest(F.lit(1), F.floor(F.lit(limit) / F.greatest(F.lit(1), F.max("bytes").over(most)))))
    rows = rows.withColumn("shard", F.concat_ws("-", "shard", "_task", part)).drop("_task")
    return rows.withColumn("shard_bytes", F.sum("bytes").over(Window.partitionBy("shard")))


def write_shards(df: DataFrame, keys: list[str], size: Column, limit: int, path: str) -> DataFrame:
    """Write ``df`` in one folder ``shard=...`` per shard, each by one task, and return a frame that reads it back.

    There are as many tasks as shards, so a task holds one or a few of them however many there are.
    """
    directory = shard_directory(df, keys, size, limit)
    sharded = with_shards(df, keys, size, limit, directory)
    sharded.repartition(max(1, directory.count()), "shard").write.partitionBy("shard").parquet(path)
    return df.sparkSession.read.schema(sharded.schema).parquet(path).select(*sharded.columns)
