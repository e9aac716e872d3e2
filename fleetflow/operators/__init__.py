"""The core transformations, from raw trips and forecasts to orders and reports."""
