"""The home-win model: features, training, persistence, cross-validation and hyperparameter tuning."""
