"""Shared utilities for corpus operators: document keys, array expressions and batch processing."""
