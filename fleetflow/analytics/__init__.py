"""Reports on demand patterns, fleet size and the quality of past forecasts and plans."""
