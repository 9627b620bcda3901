"""Table scans, validated ingestion and file sinks."""
