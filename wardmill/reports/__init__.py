"""Reports for finance, quality management and capacity planning.

Each report takes the source tables it needs and has a ``run_`` entry point that reads them from a directory.
Omit optional lookup tables when reporting on encounters, which are already enriched, as ``stored`` does.
"""
