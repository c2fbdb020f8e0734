"""Reusable DataFrame operators: relational, incremental, history, joins, quality, ranking, tables."""
