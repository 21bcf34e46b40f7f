"""Writing tables: atomic replace, create-once, upsert by key, append, explicit locations."""
