"""Tokenization, decoding and compressed storage of token ids."""
