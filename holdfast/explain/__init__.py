"""Model explainability: Shapley values and feature importance."""
