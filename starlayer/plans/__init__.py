"""Jobs: the layer builds and the named queries, each starting from a folder
of raw feeds (or a stored warehouse) and returning a DataFrame."""
