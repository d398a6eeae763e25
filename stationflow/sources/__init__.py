"""Readers with explicit schemas, and the stored tables that jobs write to."""
