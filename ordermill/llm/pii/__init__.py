"""PII detection and keyed pseudonymisation of text using realistic surrogate values."""
