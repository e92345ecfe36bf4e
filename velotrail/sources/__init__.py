"""Sources and landing: table scans, delivered archives, CSV members, backfill requests."""
