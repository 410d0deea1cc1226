"""DataFrame-to-DataFrame operators. None has side effects; each takes column names as arguments."""
