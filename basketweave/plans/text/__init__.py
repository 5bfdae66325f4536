"""Jobs that reduce, parse, audit and export tab-separated key-value text."""
