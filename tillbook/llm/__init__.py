"""Preparing text corpora for training language models, as Spark jobs.

Each module holds one operator: exact and near duplicates, repeated
passages, source mixing, quality and toxicity scores, web archives, chat
formatting and SentencePiece encoding.  ``tillbook.llm.queries`` runs each at
its production settings over a folder of tables.
"""
