"""Non-blocking data quality checks. Checks that can fail a load are in ``sources.constraints``."""
