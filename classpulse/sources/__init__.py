"""Table readers, declared schemas and landed-input readers."""
