"""Data sources and sinks: feeds, landing files and warehouse tables."""
