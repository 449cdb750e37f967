"""Features, training, the model registry and scoring."""
