"""Market-basket analysis on Spark: which products are sold, or viewed, together."""
