"""Operators for preparing text corpora: de-duplication, filtering, extraction, scoring and encoding.

Each operator is a function on DataFrames with named key and text columns, and
each module ends with a ``*_query(spark, tables_dir)`` that applies its operator
to a folder of tables. Conventions shared by all operators:

- A null text counts as an empty text. Texts are read whole, however long.
- Only the named columns are read; other columns never clash with an
  operator's own.
- Rows that repeat a key are each processed. Empty tables give empty results.
"""
