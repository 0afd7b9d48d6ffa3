"""Point-in-time lending analytics on Apache Spark, from raw extracts to credit decisions."""

__version__ = "0.1.0"
