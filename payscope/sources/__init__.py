"""Table schemas, readers, the keyed load of the star schema and CSV ingestion."""
