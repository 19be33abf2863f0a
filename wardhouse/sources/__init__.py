"""Declared schemas, typed source reads and versioned table writes."""
