"""Operators that prepare text for training language models.

Each module holds one operator with its own general interface; ``jobs`` runs
them with production parameters over a folder of tables.
"""
