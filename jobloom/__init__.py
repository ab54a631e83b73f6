"""Jobloom turns job-board listings into labour-demand analytics with Apache Spark."""

__version__ = "0.1.0"
