"""Preparing text corpora for language-model training.

Each module holds one operator on a DataFrame of documents, pages,
conversations or embeddings: web archives, near-duplicate groups, chat
formatting, token counts, packing, text extraction from HTML, repeated
passages, language-model scores, quality rules, benchmark decontamination,
source mixing, whitening and clustering.
"""
