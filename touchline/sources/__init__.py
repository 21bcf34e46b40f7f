"""Readers: landing tables, keyed JSON match documents, file listings, storage roots."""
