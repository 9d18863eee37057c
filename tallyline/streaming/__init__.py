"""Streaming jobs that incrementally update a table.

Like the batch jobs, they take ``(spark, data_dir, output_dir)``. They process all available data and return
their table. When rerun with the same ``output_dir``, they resume from their checkpoint; with a trigger
interval set in ``Pace``, they run until stopped.

Per-key state is kept in Spark's state store. Arbitrarily late events are accepted, so there is no
watermark, and the store uses RocksDB so that state is not limited by memory. Each micro-batch touches only
its own keys and writes only new or changed rows.
"""
