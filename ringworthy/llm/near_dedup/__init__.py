"""Cluster near-duplicates by the Hamming distance between their SimHash fingerprints."""
