"""Network traffic analytics on Spark, for stored flow records and live packet topics."""

__version__ = "0.1.0"
