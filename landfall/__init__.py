"""A Spark warehouse that links air arrivals at the US border to ports and city climates."""

__version__ = "0.1.0"
