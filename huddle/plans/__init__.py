"""Jobs over the raw tables: mart batches, refresh, reports, audits and models."""
