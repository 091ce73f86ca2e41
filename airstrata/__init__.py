"""A medallion-architecture data lake and analytics for aircraft position reports, in PySpark."""

__version__ = "0.1.0"
