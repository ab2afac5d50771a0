"""Cleaning and feature engineering: from the three sources to the fact and model tables."""
