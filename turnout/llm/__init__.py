"""Operators that turn a raw corpus into training data for language models.

Text operators read the ``doc_id`` (integer) and ``text`` columns. Other columns are ignored or
passed through, and any column with the same name as an output column is overwritten. Null text is
treated as empty, and empty input produces empty output. Each operator documents how it handles
other edge cases.

Intermediate tables are written to ``spark.checkpoint.dir``, so losing an executor only requires
rerunning that executor's tasks.
"""
