"""Word statistics and models for text corpora."""
