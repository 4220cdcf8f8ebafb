"""Operators for preparing and scoring language-model training text."""
