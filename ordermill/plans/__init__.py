"""Pipeline jobs: validation, transformation, the workflow that orchestrates them, and backfill."""
