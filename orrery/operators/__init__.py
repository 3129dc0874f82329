"""Relational operators over DataFrames: ranking, scans, sets, joins, aggregates."""
