"""Operators that prepare text, token and vector data for training language models."""
