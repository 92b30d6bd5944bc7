"""Readers for the stored tables and the landed payloads."""
