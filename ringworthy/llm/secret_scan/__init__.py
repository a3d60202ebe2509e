"""Detect passwords, keys and tokens in text, using a trigram index to skip most regex matching."""
