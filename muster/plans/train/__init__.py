"""Jobs that split the training data and train individual models."""
