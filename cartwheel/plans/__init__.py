"""Batch jobs that move events between topics, the lake's layers and the warehouse."""
