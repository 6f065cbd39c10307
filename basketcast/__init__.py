"""Repeat-purchase analytics on Spark: predict which products each user will reorder in their next order."""

__version__ = "0.1.0"
