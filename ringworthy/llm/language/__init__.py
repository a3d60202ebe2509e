"""Language identification for pages and documents, combining text, markup and URL signals."""
