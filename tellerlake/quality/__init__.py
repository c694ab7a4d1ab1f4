"""Data quality checks, declarative test suites and reconciliations."""
