"""Machine learning models trained on the sales facts."""
