"""DataFrame transformations. None of them reads from a source or writes to a sink."""
