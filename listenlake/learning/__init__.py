"""Models trained on listening history, each with evaluation metrics."""
