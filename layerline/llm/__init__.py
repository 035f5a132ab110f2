"""Operators for preparing text corpora for language-model training.

Each module holds one operator over DataFrames and one function of
``(spark, sf_dir)`` that applies it to the whole ``documents`` table.
"""
