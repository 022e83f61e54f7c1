"""Jobs and reports exposed as ``(spark, data_dir) -> DataFrame`` functions.

``data_dir`` is a :class:`~dayledger.sources.dataset.Dataset` folder and is treated as read-only.
Jobs write to a new warehouse under ``spark.checkpoint.dir``, which references the dataset's tables
without copying them. This makes the functions safe for dry runs on real data; to modify a
persistent warehouse, use :mod:`dayledger.plans` or the CLI instead. Reports and models can also
run on a persistent warehouse through :func:`dayledger.queries.by_name.run_report`.
"""
