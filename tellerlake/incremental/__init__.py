"""Idempotent incremental loads that update existing tables without a full rebuild."""
