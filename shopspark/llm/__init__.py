"""Preparation of text and embeddings for training language models."""
