"""DataFrame -> DataFrame operators of the listing analytics."""
