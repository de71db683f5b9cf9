"""Spark jobs for price models, recommenders, uplift modelling and service monitoring."""

__version__ = "0.1.0"
