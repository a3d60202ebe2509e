"""Detect benchmark contamination in training documents."""
