"""DataFrame-to-DataFrame building blocks: profiles, keys, samples, contexts, trip checks and ingest requests."""
