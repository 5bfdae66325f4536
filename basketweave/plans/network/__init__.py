"""Jobs that analyze the product graph."""
