"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmart.config import new_run_dir

#: 64-bit blocks of the largest Bloom filter: 8 MB of bits. More keys only raise the share of false positives.
MAX_BLOCKS = 1 << 20
#: Bytes of rows that go to a Python step at once, where the session sets no limit of its own.
BATCH_BYTES = 1 << 20


def small_batches(spark: SparkSession) -> None:
    """Bound what Python steps get at once by bytes: ten thousand long texts take much memory on both sides."""
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(setting, None) is None:
        spark.conf.set(setting, str(BATCH_BYTES))


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the session's shared folder and read it back.

    What follows starts from those files, so a lost executor costs no more than
    the tasks it ran, and a frame used twice is computed once.
    """
    return _written(df, new_run_dir(df.sparkSession, name))


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Workspace:
    """A folder for the tables that a computation writes on its way; it goes when the computation ends.

    By then, what the computation returns must have been written elsewhere.
    """

    def __init__(self, spark: SparkSession, name: str):
        self._spark, self._folder, self._tables = spark, new_run_dir(spark, name), 0

    def staged(self, df: DataFrame, name: str) -> DataFrame:
        self._tables += 1
        return _written(df, f"{self._folder}/{self._tables}-{name}")

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_) -> None:
        context = self._spark.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def bloom_probe(key: Column, blocks: int) -> tuple[Column, Column]:
    """A key's block in a blocked Bloom filter, and its four bits there."""
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(key, F.lit(k)), F.lit(64)).cast("int")) for k in range(4)]
    return F.pmod(F.xxhash64(key), F.lit(blocks)), bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2]).bitwiseOR(bits[3])


def bloom_filter(keys: DataFrame, column: str, count: int) -> tuple[DataFrame, int]:
    """The filter of about ``count`` keys, of bounded size and so safe to broadcast, and its number of blocks."""
    blocks = min(MAX_BLOCKS, 1 << max(4, (count // 4).bit_length()))
    block, bits = bloom_probe(F.col(column), blocks)
    return keys.select(block.alias("block"), bits.alias("bits")).groupBy("block").agg(F.bit_or("bits").alias("filled")), blocks


def rows_with_keys(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """The ``rows`` whose ``column`` occurs in ``keys``, a written table.

    A Bloom filter drops most others where they are read, so that only what is
    wanted, and a few false positives, moves to the exact join.
    """
    bloom, blocks = bloom_filter(keys, column, keys.count())
    block, bits = bloom_probe(F.col(column), blocks)
    near = (rows.select(F.struct("*").alias("row"), block.alias("block"), bits.alias("bits"))
            .join(F.broadcast(bloom), "block").where(F.col("filled").bitwiseAND(F.col("bits")) == F.col("bits")).select("row.*"))
    return near.join(keys.select(column), column, "left_semi").select(*rows.columns)


def released(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same batches. What each took goes back to the system after it.

    A worker process outlives its task, and memory that it keeps is missing to others.
    """
    for batch in batches:
        yield batch
        del batch
        pa.default_memory_pool().release_unused()


def batches_by_bytes(batches: Iterator[pa.RecordBatch], column: str, limit: int) -> Iterator[pa.Table]:
    """Regroup record batches so that ``column`` holds about ``limit`` bytes at a time.

    A row is never split: one longer than the limit makes a table of its own.
    """
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in released(batches):
        start = 0
        lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        for row, length in enumerate(lengths):
            if size and size + length > limit:
                held.append(batch.slice(start, row - start))
                yield pa.Table.from_batches(held)
                held, size, start = [], 0, row
            size += int(length)
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)


def sorted_chunks(batches: Iterator[pa.RecordBatch], keys: list[str], size, limit: int) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Sorted rows in chunks of about ``limit``, cut between groups of equal ``keys`` where that is possible.

    Also yields the number of each row's group, and whether the group may go on in another chunk or task.
    """
    def chunk(open_end: bool) -> tuple[pa.Table, np.ndarray, np.ndarray]:
        group = np.cumsum(changes(*(table[k].to_numpy() for k in keys))) - 1
        return table, group, (group == 0) & open_start | (group == group[-1]) & open_end

    held, open_start = [], True
    for batch in released(batches):
        held.append(pa.Table.from_batches([batch]))
        if sum(map(size, held)) >= limit:
            table = pa.concat_tables(held).combine_chunks()
            last = int(np.flatnonzero(changes(*(table[k].to_numpy() for k in keys)))[-1])
            held = [table.slice(last)] if last else []
            table = table.slice(0, last) if last else table
            yield chunk(open_end=not last)
            open_start = not last
    if held:
        table = pa.concat_tables(held).combine_chunks()
        yield chunk(open_end=True)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], size, limit: int) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Sorted rows in chunks of about ``limit``, with the number of each row's group of equal ``keys``.

    A group is never cut: one above the limit makes a larger chunk.
    """
    def chunk(parts: list[pa.Table]) -> tuple[pa.Table, np.ndarray]:
        table = pa.concat_tables(parts).combine_chunks()
        return table, np.cumsum(changes(*(table[k].to_numpy() for k in keys))) - 1

    held, total, open_key = [], 0, None
    for batch in released(batches):
        if not len(batch):
            continue
        table = pa.Table.from_batches([batch])
        last = int(np.flatnonzero(changes(*(table[k].to_numpy() for k in keys)))[-1])
        key = [table[k][last].as_py() for k in keys]
        if total + size(table) >= limit and key != open_key:
            closed = [*held, table.slice(0, last)] if last else held
            if closed:
                yield chunk(closed)
            held, total, table = [], 0, table.slice(last)
        held.append(table)
        total += size(table)
        open_key = key
    if held:
        yield chunk(held)


def changes(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before, in sorted columns."""
    out = np.ones(len(columns[0]), bool)
    out[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return out


def has_numbers(column: str) -> Column:
    """Whether an array holds numbers only: at least one, none null or infinite."""
    number = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(column) > 0) & number, F.lit(False))


def padded(column: pa.ListArray, width: int, kind: type = float) -> np.ndarray:
    """Vectors as the rows of a matrix, in double precision unless ``kind`` says otherwise; shorter ones go on with zeros."""
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width), kind)
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out
