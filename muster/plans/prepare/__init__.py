"""Data cleaning and feature engineering jobs for the passenger tables."""
