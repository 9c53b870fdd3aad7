"""Column-level functions: text tokens, XML fields, dates, customer references."""
