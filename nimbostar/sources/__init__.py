"""Data sources and sinks: Parquet tables, CSV feeds, XML catalogs, databases and the weather service."""
