"""Reusable DataFrame operators for building reports.

Log data is skewed: one host, visitor or URL can account for a third of all rows. Where a naive
plan would send all rows for a key to one task, these operators pre-aggregate or split the key into
blocks while still producing exact results.
"""
