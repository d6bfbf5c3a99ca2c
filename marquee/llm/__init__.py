"""Operators for preparing text corpora, embeddings and web pages at scale."""
