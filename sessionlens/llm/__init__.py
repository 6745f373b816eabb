"""Preparation of text corpora for language models: cleaning, de-duplication, formatting and tokenizing.

Operators take and return DataFrames or columns and keep every other column of
their input. ``jobs`` applies them to whole tables.
"""
