"""Preparation of training text on Spark: filtering, deduplication, mixing, tokens, packing.

Every operator takes a DataFrame of documents (or vectors) and works on whole tables and
whole texts. ``jobs`` applies the operators to the tables of a data folder.
"""
