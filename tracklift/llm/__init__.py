"""Operators for preparing language-model training data.

Each module holds one operator over a table of documents; ``queries`` holds the ready
jobs that read the landed tables and apply an operator with its production parameters.
"""
