"""Table definitions, readers and writers. All paths are caller-supplied URIs."""
