"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator over DataFrames of documents, web pages or
conversations. ``queries`` applies them to a folder of tables.
"""
