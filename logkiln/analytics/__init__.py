"""Cross-file reports. Each takes parsed records or raw lines and returns a DataFrame."""
