"""Table schemas, raw-table loaders with quarantine, and file readers."""
