"""Models trained on listening history, with support for evaluation on held-out data."""
