"""Operators on DataFrames: image transforms, hashing, joins and reports."""
