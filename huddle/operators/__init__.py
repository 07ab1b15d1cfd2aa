"""Generic DataFrame operators: dedup, sampling, conform, upsert, snapshots, graphs, sketches."""
