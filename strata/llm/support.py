"""Helpers shared by the operators: stored tables, row numbers, text buffers, worker caches."""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator
from types import ModuleType

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import run_folder


def stored(df: DataFrame, name: str, *by: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder, in folders by ``by``, and read it back.

    Later steps then start from the written table: nothing before it runs
    again, also when executors are lost.
    """
    path = run_folder(df.sparkSession, name)
    df.write.partitionBy(*by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, key: list[str], order: list[str], out: str, rows_per_task: int = 250_000) -> DataFrame:
    """Number the rows of every ``key`` from 0 without gaps, as a long column ``out``.

    A key is spread over hashed parts of about ``rows_per_task`` rows at most.
    Each part is numbered on its own and starts where the parts before it end,
    so a key that holds most of the table never lands in one task.  ``df`` is
    read twice and should be a stored table.
    """
    parts = max(1, math.ceil(df.count() / rows_per_task))
    df = df.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)).cast("int"))
    by = [*key, "_part"]
    row = F.row_number().over(Window.partitionBy(*by).orderBy(*order)).cast("long") - 1
    if parts == 1:
        return df.withColumn(out, row).drop("_part")
    before = Window.partitionBy(*key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = df.groupBy(*by).count().select(*by, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    return (df.withColumn(out, row).join(starts, by)
              .withColumn(out, F.col(out) + F.col("_start")).drop("_part", "_start"))


def slot_bits(rows: DataFrame, column: str, slots: int = 1 << 26) -> np.ndarray:
    """One bit for each of ``slots`` (a power of two): whether a value of the long ``column`` falls into it.

    However many rows there are, at most that many bits come to the driver.
    """
    words = rows.groupBy(F.shiftright(F.col(column).bitwiseAND(F.lit(slots - 1)), 5).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast({column} & 31 as int))")).alias("bits")).toArrow()
    taken = np.zeros(slots // 32, np.uint32)
    taken[words["word"].to_numpy()] = words["bits"].to_numpy()
    return taken.view(np.uint8)


def marked(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether the bit of each value's slot is set."""
    slot = values & np.uint64(8 * len(table) - 1)
    return ((table[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1).astype(bool)


def slot_filter(rows: DataFrame, column: str) -> Callable[[str], Column]:
    """A condition on a long column that holds for every value in ``column`` of ``rows``, and for few others.

    It needs no shuffle: each task gets one bit for every slot of :func:`slot_bits`.
    """
    bits = rows.sparkSession.sparkContext.broadcast(slot_bits(rows, column).tobytes())

    @F.pandas_udf("boolean")
    def taken(values: pd.Series) -> pd.Series:
        return pd.Series(marked(np.frombuffer(bits.value, np.uint8), values.to_numpy().view(np.uint64)))

    return taken


def text_slices(batches: Iterator[pa.RecordBatch], column: str,
                most_bytes: int = 2 << 20) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut record batches into runs of rows with at most ``most_bytes`` of text (one row may exceed it).

    Yields (rows, bytes, bounds): the UTF-8 bytes of the run's texts one after
    another, and where each text starts and the last one ends.  NULL is empty.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
        _, where, data = texts.buffers()
        ends = np.frombuffer(where, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + most_bytes, "right")) - 1)
            yield batch.slice(first, last - first), raw[ends[first]:ends[last]], ends[first:last + 1] - ends[first]
            first = last


def sums_between(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values[bounds[i]:bounds[i + 1]]`` along the first axis for every i; 0 for empty runs."""
    out = np.zeros((len(bounds) - 1, *values.shape[1:]), np.float64 if values.dtype.kind == "f" else np.int64)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        out[full] = np.add.reduceat(values, bounds[full], axis=0, dtype=out.dtype)
    return out


def worker_cache(name: str, make: Callable[[], object]) -> object:
    """An object that lives as long as this Python worker, made on first use.

    Functions shipped by value get new module globals with every task; what is
    costly to build and worth keeping between tasks is held here instead.
    """
    store = sys.modules.setdefault("strata_worker_cache", ModuleType("strata_worker_cache"))
    if not hasattr(store, name):
        setattr(store, name, make())
    return getattr(store, name)
