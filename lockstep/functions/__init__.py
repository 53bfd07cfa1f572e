"""Column-level building blocks: typed JSON access and the change-message wire format."""
