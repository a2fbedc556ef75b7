"""Sources: raw PGN text, staged chunk tables and archived feature snapshots."""
