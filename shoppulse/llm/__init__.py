"""Preparation of text, pages and embeddings for training language models."""
