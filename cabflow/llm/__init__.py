"""Operators for preparing text corpora: classify, filter, deduplicate, tokenize, pack, shard.

Each module holds one operator that takes DataFrames and returns a DataFrame; ``jobs`` runs
them over the tables of one data folder.
"""
