"""Operators and jobs that prepare web text for training language models."""
