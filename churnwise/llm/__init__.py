"""Operators that prepare language-model training text: formatting, filtering,
deduplication, decontamination and tokenization of document tables.

Each module holds one operator with its own interface; ``jobs`` applies them to
whole tables with production settings.
"""
