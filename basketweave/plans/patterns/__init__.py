"""Jobs that mine frequent itemsets and sequential patterns."""
