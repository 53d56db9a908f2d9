"""Spark jobs that turn sparse satellite and station readings into daily algae nowcasts."""

__version__ = "0.1.0"
