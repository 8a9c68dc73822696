"""Preparing text corpora for language-model training.

Each module holds one operator over a table of texts or vectors; ``queries``
holds the ready-made jobs that apply them to the tables of a folder.
"""
