"""Operators for preparing language-model training data: quality rules, near duplicates, secrets,
mixing, packing, extraction, scoring, nearest neighbours and chat formatting.

Every operator takes and returns DataFrames. A word is a maximal run of characters other than
space, tab, line feed, vertical tab, form feed and carriage return, throughout.
"""
