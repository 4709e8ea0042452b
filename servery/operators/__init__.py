"""General-purpose DataFrame operators, each designed to handle heavily skewed keys."""
