"""Batch and real-time processing of a feed of social-media posts ("pins") on Spark."""

__version__ = "0.1.0"
