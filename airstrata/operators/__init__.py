"""Reusable DataFrame transformations.

All are designed for skewed data, where one aircraft, feed, location or report may account for a
large share of the rows: each pre-aggregates before shuffling, buckets its keys by time or salts them.
"""
