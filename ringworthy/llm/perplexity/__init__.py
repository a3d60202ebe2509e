"""Perplexity scoring with an n-gram language model trained in Spark."""
