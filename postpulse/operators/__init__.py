"""DataFrame transformations.  Each takes and returns a DataFrame and is lazy."""
