"""Operators that turn a raw text corpus into training data.

Each module holds one operator: quality rules, licence scans, token records, a
quality classifier, token counts, page text, benchmark decontamination, source
mixing, secret scans and near-duplicate joins.  :mod:`chunkrank.llm.queries`
applies them to the tables of a folder.
"""
