"""matchlake: ball-by-ball cricket data on Spark.

The library ingests nested JSON match documents into typed delivery tables,
keeps a ledger of processed files, exchanges deliveries with per-match CSV
exports, and builds match, player and season reports. Every job is a
DataFrame plan: sources and sinks sit at the edges, the rest is built-in
Spark SQL expressions, joins, aggregates and windows.
"""

__all__ = ["session", "schemas"]
