"""Reusable DataFrame transformations for the wire format, event rules and skew-safe algorithms."""
