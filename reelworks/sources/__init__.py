"""Data sources and sinks: the catalog, the response log, the call log and CSV files."""
