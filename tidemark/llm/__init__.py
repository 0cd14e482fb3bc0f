"""Preparing text corpora for language-model training.

Each module holds one operator as functions from DataFrame to DataFrame, and
a thin query of ``(spark, base_dir)`` that applies it to a whole table.
Nothing outside this package imports it.
"""
