"""Airfare collection and analytics on Spark: plan searches, load fares and analyse prices."""

__version__ = "0.1.0"
