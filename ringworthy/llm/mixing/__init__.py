"""Mix possibly overlapping sources to target weights while minimizing document repetition."""
