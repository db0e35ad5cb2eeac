"""Relational operators of the warehouse: layers, joins, dimensions, merges and checks."""
