"""Operators that prepare documents, pages and embeddings for language-model training."""
