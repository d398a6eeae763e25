"""DataFrame transformations. Operators never read the wall clock or write to a caller's table."""
