"""DataFrame operators of the lead lifecycle."""
