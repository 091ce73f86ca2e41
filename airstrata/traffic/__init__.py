"""Traffic statistics that supplement the gold table, by country, time, operator, altitude and location."""
