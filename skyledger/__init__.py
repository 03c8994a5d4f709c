"""Flight-delay, weather and airport-congestion analytics on Apache Spark."""

__version__ = "0.1.0"
