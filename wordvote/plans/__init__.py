"""Predefined queries over a directory of the standard tables (see `wordvote.sources.tables`).

Each takes ``(spark, table_dir)`` and returns a DataFrame. Queries that write output also take
``output_dir``, which defaults to a new directory under the session's shared checkpoint directory.

Each module has a ``_sql`` counterpart with DuckDB reference queries, written directly from the
definitions without the optimizations used in the Spark plans. The tests compare the two.
"""
