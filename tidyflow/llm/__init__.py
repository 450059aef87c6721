"""Preparation of text corpora for language models, as Spark jobs.

``chat`` renders conversations, ``quality`` grades documents, ``line_dedup``,
``passages`` and ``simhash`` remove repetition, ``decontaminate`` finds
benchmark passages, ``secrets`` finds credentials, ``lexicon`` and
``token_files`` turn texts into token ids, ``similar_vectors`` searches
embeddings. ``queries`` runs them over the stored tables.
"""
