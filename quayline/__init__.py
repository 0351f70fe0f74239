"""Quayline loads wide supply-chain feeds into a validated store and analyses them with Spark."""

__version__ = "0.1.0"
