"""Approximate aggregates from small, mergeable sketches, for when exact results are too costly."""
