"""Readers for input tables, lake files, pushed payloads and key-value records."""
