"""Column functions: text parsing, ids, URLs, bins and display labels."""
