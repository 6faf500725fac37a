"""PySpark ETL pipelines, data quality checks and reports for hospital encounters."""

import logging

__version__ = "0.1.0"

logging.getLogger(__name__).addHandler(logging.NullHandler())
