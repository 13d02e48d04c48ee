"""Preparation of text corpora for language-model training.

Each module holds one operation over a table of documents (``doc_id``,
``text``); ``queries`` applies them to the tables of a data folder.
"""
