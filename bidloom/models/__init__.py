"""Models trained on bid records."""
