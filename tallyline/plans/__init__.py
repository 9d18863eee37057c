"""Batch jobs, grouped by service.

Every job is a function of ``(spark, data_dir)`` that reads its tables from the data directory and returns
a DataFrame. Jobs that write tables also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Where a job can be expressed in plain SQL, the equivalent query is stored next to it in
``sql/<job>.sql``, in the DuckDB dialect.
"""
