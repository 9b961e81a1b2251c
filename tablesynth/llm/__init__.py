"""Text operators that prepare training data for language models."""
