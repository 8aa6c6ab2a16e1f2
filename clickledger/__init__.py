"""Marketing attribution for e-commerce event data, built on Spark DataFrames and streams."""

__version__ = "0.1.0"
