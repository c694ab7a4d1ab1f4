"""Train, persist and backtest customer behaviour models using Spark aggregates and MLlib."""
