"""End-to-end pipelines: warehouse refresh, bootstrapping from files, and write-audit-publish."""
