"""Jobs that merge ingested lines into stored tables and are safe to rerun."""
