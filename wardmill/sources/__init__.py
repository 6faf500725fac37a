"""Table schemas, readers for upstream data, and the stored tables that loads publish."""
