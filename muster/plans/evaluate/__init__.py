"""Evaluation jobs for the baseline rules and models."""
