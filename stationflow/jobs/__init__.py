"""Idempotent batch jobs that modify stored tables. Each can be rerun, even after a crash, without duplicating rows."""
