"""Point-of-sale analytics on Spark: sales reports, basket mining and stocking recommendations."""

__version__ = "0.1.0"
