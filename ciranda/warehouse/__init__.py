"""A star schema with six dimensions and three fact tables, and the data marts built on it."""
