"""Preparation of language-model training data: filtering, deduplication, packing, search and encoding.

Every operator takes and returns DataFrames; ``queries`` holds one ready-to-run
job per operator over a folder of Parquet tables.
"""
