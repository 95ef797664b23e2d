"""Machine learning jobs trained on viewing history."""
