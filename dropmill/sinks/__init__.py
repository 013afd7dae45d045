"""Writers for datasets, single files, raw bytes, reports and tables that are upserted by key."""
