"""Operators that turn a text corpus into training data.

They take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Spark handles partitioning,
shuffles and joins; within each task, NumPy and Arrow process batches of a few megabytes of text. Nothing else in
the library depends on this package.

Two conventions apply throughout. Operators that add columns overwrite existing columns of the same name and preserve
all others. Operators that compare documents scan their input more than once, so the input should be materialized.
"""
