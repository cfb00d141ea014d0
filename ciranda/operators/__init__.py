"""General-purpose relational operators that are robust to key skew."""
