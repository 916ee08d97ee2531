"""Jobs that write data: ingestion, mart builds, enrichment, reconciliation and dashboards."""
