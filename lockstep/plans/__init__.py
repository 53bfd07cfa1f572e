"""Named jobs: each takes a session and the folder of raw tables and returns its result."""
