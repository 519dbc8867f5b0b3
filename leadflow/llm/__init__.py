"""Operators that prepare text and vectors for training language models.

Each module holds one operator that works on DataFrames of any size:
extraction of page text, quality and toxicity scores, near-duplicate and
repeated-passage removal, fingerprints, mixing of sources, packing and files of
token ids. ``queries`` applies them to a folder of tables.
"""
