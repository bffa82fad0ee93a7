"""Exact Jaccard similarity join of documents on word n-grams, using vertical partitioning."""
