"""Statistical models. All data scans run in Spark; only small aggregates are collected."""
