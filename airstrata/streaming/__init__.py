"""Structured Streaming jobs.

Every ``start_*`` function takes table and checkpoint locations and returns the running query.
When restarted with the same locations, a query resumes from its checkpoint without data loss
or duplicates.
"""
