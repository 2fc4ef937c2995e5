"""Sources and sinks: table folders, raw JSON-lines snapshots, manifests, landing,
paged HTTP-style sources, JSON array extracts and simulator CSV exports."""
