"""Hashtag and mention analytics for streams and archives of short posts, on Spark."""

__version__ = "0.2.0"
