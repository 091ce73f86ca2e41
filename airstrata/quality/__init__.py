"""Data quality checks for the source feeds and each layer's transformations."""
