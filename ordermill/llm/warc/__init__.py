"""Web archives (WARC) with payload deduplication."""
