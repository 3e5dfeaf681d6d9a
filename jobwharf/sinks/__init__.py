"""Idempotent writers that can be retried after an interruption without duplicating or losing data."""
