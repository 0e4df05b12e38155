"""Operators on DataFrames: matching, dimensions, load rules, reports, analyses and checks."""
