"""Writers of the stored tables: first load, replace, keyed upsert and evolution."""
