"""Ingest, clean, price, score and serve a vehicle insurer's policies and claims on Spark."""

__version__ = "0.1.0"
