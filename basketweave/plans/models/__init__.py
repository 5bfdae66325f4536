"""Jobs that train models on basket data."""
