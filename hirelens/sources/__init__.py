"""Raw schemas, table loading, scans and sinks."""
