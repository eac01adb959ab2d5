"""Table scans, link-file readers, snapshots and writers."""
