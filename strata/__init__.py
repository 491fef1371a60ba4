"""strata: Spark jobs for a customer-event platform.

Landing CSV (bronze) is refined into typed, date-partitioned Parquet (silver)
and daily per-customer totals (gold); datasets are synced between stores and
published to warehouses; sensitive values are replaced by keyed tokens that a
vault table can reverse; broker messages are decoded in batch and as streams;
catalog documents are analysed, searched and maintained; lineage events are
turned into run and dataset reports.

Every operator is a ``DataFrame -> DataFrame`` function so that jobs compose
with ``DataFrame.transform``; I/O lives in :mod:`strata.sources` and the named
jobs in :mod:`strata.plans` and :mod:`strata.streaming`.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
