"""ML models that predict opening value, opening quality and offer acceptance probability."""
