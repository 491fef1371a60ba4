"""Readers and writers: landing CSV, partitioned Parquet, stores, warehouses, JDBC, topics."""
