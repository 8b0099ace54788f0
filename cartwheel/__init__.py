"""Cartwheel: a Spark pipeline for e-commerce events, from topics to lake, warehouse and reports."""

__version__ = "0.1.0"
