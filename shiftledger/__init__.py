"""Equipment-effectiveness analytics for factory shift records, built on Apache Spark."""

__version__ = "0.1.0"
