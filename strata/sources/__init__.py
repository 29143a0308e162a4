"""Feed specifications, feed readers and the layered table store."""
