"""Jobs that reshape tickets for further analysis."""
