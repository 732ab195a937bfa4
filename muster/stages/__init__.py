"""`pyspark.ml` feature stages that can be fitted on one table, saved, and applied to others."""
