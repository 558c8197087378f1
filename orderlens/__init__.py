"""Order analytics for an online marketplace, built on Apache Spark."""

__version__ = "0.1.0"
