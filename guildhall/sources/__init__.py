"""Raw data sources: declared schemas and readers for tables, streams and CSV extracts."""
