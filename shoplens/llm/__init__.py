"""Operators that prepare text for language-model training.

Each module holds one operator on DataFrames; ``jobs`` applies them to the
document and page tables of a folder.
"""
