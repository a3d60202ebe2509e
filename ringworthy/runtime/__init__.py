"""What jobs need from the cluster: a session, its file system and shared scratch space."""
