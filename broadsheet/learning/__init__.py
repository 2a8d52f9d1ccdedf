"""Models trained on the archive and on relevance judgments. Training data stays distributed; only models are collected."""
