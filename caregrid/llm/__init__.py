"""Preparation of clinic text for language-model training.

Each module holds one operator over a DataFrame of texts, pages, chats or
vectors; ``jobs`` applies them to a folder of tables.  Nothing else in the
library imports this package.
"""
