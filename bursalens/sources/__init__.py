"""Data I/O: input schemas, locations, keyed tables and intermediate results."""
