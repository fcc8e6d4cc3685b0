"""Table and feed readers."""
