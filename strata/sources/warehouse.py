"""Warehouse tables: switched appends and keyed merges of gold.

The writer format is a parameter ("bigquery" with its connector on the
classpath, "parquet" for a table folder); appends go through
``DataFrameWriter`` exactly as a warehouse connector expects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def warehouse_enabled(setting: str | None) -> bool:
    """The switch is on only for 'true' in any letter case."""
    return setting is not None and setting.lower() == "true"


def warehouse_append(df: DataFrame, table: str, fmt: str = "parquet", setting: str | None = "false",
                     **options) -> bool:
    """Append ``df`` to the warehouse table when the switch is on; rows are never deduplicated.

    ``table`` is a path for file formats or a table name for connectors.  Returns
    whether anything was written.
    """
    if not warehouse_enabled(setting):
        return False
    writer = df.write.format(fmt).mode("append").options(**options)
    if fmt in ("parquet", "orc", "json", "csv"):
        writer.save(table)
    else:
        writer.option("table", table).save()
    return True


def null_safe_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Join condition matching every key column, NULL equal to NULL."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def merge_by_key(current: DataFrame, changes: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Upsert ``changes`` into ``current`` by ``keys`` (NULL matches NULL).

    Matching rows take the new values, new keys are inserted, keys absent from
    ``changes`` stay.  Merging the same changes again gives the same table.
    """
    c = current.select(*keys, *values).alias("c")
    n_marked = changes.select(*keys, *values, F.lit(True).alias("_new")).alias("n")
    joined = c.join(n_marked, null_safe_keys(c, n_marked, keys), "full")
    cols = [F.when(F.col("n._new").isNotNull(), F.col(f"n.{k}")).otherwise(F.col(f"c.{k}")).alias(k)
            for k in keys]
    cols += [F.when(F.col("n._new").isNotNull(), F.col(f"n.{v}")).otherwise(F.col(f"c.{v}")).alias(v)
             for v in values]
    return joined.select(*cols)
