"""Jobs that profile the impact of filters and pair caps before a run."""
