"""Preparation of training data for language models: filtering, deduplication and encoding."""
