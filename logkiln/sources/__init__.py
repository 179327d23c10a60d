"""Log data sources: Parquet tables, file directories, uploads and upload notifications."""
