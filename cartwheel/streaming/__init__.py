"""Structured Streaming jobs over the topics: raw ingestion, continuous staging and live views."""
