"""Table readers and writers, and the shared output folder."""
