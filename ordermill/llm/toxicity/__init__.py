"""Toxic span detection and document scoring with a linear-chain conditional random field."""
