"""Exploratory data analysis reports for the passenger tables."""
