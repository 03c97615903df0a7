"""DataFrame operators of the ingestion job: transform, merge, schema, batches, gold, warehouse."""
