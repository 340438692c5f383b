"""Preparation of language-model training text: quality, language and toxicity
models, near-duplicate search, sharding, tokenizing, packing and web archives.

Each module holds one operator on DataFrames and a job that applies it to the
tables of a folder. Nothing outside this package imports it.
"""
