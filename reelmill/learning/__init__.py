"""Machine learning models trained on likes, tags and profiles."""
