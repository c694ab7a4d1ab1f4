"""Identity resolution: linking customer ids that belong to the same person."""
