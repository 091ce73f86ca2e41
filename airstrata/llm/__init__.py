"""Text preprocessing for LLM training: filtering, deduplication, scoring, packing and sharding.

This package is standalone: it uses the library's shared helpers, and no other package imports it.
"""
