"""Jobs that read from storage, apply operators and write the results. Every job is safe to interrupt and rerun."""
