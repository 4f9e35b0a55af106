"""Jobs: each reads the stored tables of one folder and returns its result."""
