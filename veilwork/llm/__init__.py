"""Operators that prepare text for training language models: cleaning, de-duplication, mixing and formatting."""
