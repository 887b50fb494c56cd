"""Preparation of text corpora for training language models.

Each module holds one operator as plain functions on DataFrames; ``jobs`` applies them to
whole tables.
"""
