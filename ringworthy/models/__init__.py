"""Machine learning counterparts of the hand-written rules, trained on the cluster."""
