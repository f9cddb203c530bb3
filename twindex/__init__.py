"""Spark jobs for a trade-weighted exchange-rate index.

The package loads daily provider responses into keyed rate tables, combines them
with basket weights into a trade-weighted index rebased to 100, keeps that index
current in batch or with Structured Streaming, checks its inputs with declarative
data-quality rules and answers latest, point and range lookups.

Every operator is a function from DataFrames to a DataFrame; I/O lives in
``sources`` and ``sinks``; ``plans`` composes operators into runnable jobs.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
