"""Profiling, scaling, feature selection and dimensionality reduction for the feature matrix."""
