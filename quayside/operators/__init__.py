"""DataFrame -> DataFrame steps of the ingest, usable on batch or stream."""
