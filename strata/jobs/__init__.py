"""Ready-made jobs over the project's tables.

Each job is a function ``(spark, data_dir) -> DataFrame``: it reads the
Parquet tables under ``data_dir`` (``visits``, ``legacy_visits``,
``accounts``, ``member_changes``, ``landing_lines``, ``seed_files``), does its
work in a fresh database under the session's shared folder, and returns the
resulting table or report.
"""
