"""Column expressions for access and application log formats, file keys, URLs, timestamps and numbers."""
