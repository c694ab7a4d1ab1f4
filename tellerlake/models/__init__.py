"""Warehouse models: staging, SCD2 snapshots, dimensions, facts and the customer mart."""
