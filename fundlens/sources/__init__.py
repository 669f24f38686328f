"""Dataset schemas and I/O for CSV, JSON payloads, distributor files and tables."""
