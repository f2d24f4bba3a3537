"""Operators that turn a crawled text corpus into language-model training data.

Each module holds one operator over DataFrames; ``queries`` applies them to the
corpus tables with production settings.
"""
