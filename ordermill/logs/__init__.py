"""Audit logging: write each run's events and analyse the logs of earlier runs."""
