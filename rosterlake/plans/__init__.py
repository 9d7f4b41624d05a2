"""Jobs that build and maintain the persisted warehouse."""
