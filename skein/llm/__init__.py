"""Preparation of language-model training data: cleaning, de-duplication, tokens, packing and scoring.

Every operator takes a DataFrame of documents (``doc_id``, ``text`` and any other
columns) and returns a DataFrame; ``skein.llm.jobs`` applies them to a folder of tables.
"""
