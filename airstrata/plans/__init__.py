"""Batch jobs that build and maintain the data layers. Jobs exchange data only through persisted tables."""
