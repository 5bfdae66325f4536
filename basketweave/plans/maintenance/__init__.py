"""Jobs that populate and update persisted pair count tables."""
