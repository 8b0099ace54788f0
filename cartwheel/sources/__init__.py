"""Data sources and sinks: topics, lake tables, the warehouse and dataset folders."""
