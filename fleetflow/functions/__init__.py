"""Column expressions for hours, periods, zones and route keys."""
