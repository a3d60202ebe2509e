"""Detect each file's license from its own notices or from its parent directories."""
