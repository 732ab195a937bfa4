"""Rule-based and tree models for binary classification, as `pyspark.ml` stages."""
