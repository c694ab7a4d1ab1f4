"""Reports on customers, accounts, products and the ledger.

Window functions here run over daily, monthly or version rows per customer or account, never over raw
events. Partition size is bounded by the date range or the number of runs, even for hot keys.
"""
