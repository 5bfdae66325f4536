"""Jobs that score and break down co-purchase counts."""
