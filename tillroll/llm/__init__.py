"""Preparation of text corpora for training language models.

Every operator takes and returns DataFrames and keeps each document's integer id. Thin jobs that
apply them to whole tables are in ``tillroll.llm.jobs``.
"""
