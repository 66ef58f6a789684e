"""Readers and normalisers for the audit sources."""
