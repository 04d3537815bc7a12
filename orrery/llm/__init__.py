"""Preparing text corpora for language-model training: duplicate removal, scoring, mixing, token counts, packing.

Every operator takes DataFrames and returns a DataFrame. ``queries`` applies each of them to a folder of tables.
"""
