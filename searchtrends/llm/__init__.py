"""Preparing text corpora for language-model training.

Each module holds one operation on a table of documents, vectors or pages;
``queries`` applies them with production settings to the tables of a folder.
"""
