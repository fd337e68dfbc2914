"""Table schemas, raw reads and the warehouse the jobs write to."""
