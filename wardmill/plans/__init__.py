"""Transformations for the five analytics tables, and the full and incremental jobs that load them."""
