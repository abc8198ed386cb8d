"""Build plans: the model registry, model selection, and building models for a target."""
