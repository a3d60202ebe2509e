"""Train a document quality model on ordinal ratings and select high-quality documents."""
