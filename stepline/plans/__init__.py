"""Plans over the config table: listing, auditing, ordering and running pipelines."""
