"""Normalise DNS security logs, deliver them to their tenants and analyse them, all on Spark."""

__version__ = "0.1.0"
