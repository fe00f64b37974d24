"""Preparation of language-model training data: privacy, duplicates, quality,
packing, sharding and text extraction over tables of documents and web pages.

Every operator is a function from DataFrames to a DataFrame. The functions
that take ``(spark, data_dir)`` apply it to the tables in that folder.
"""
