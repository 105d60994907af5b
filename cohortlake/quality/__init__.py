"""Data quality and lineage: missing values, anomalies, checksums and manifests."""
