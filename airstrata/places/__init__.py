"""Location-based traffic analyses: airfields, routes, airspaces and receivers."""
