"""DataFrame operators of the success analysis."""
