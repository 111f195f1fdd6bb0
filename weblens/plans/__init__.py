"""Multi-step batch jobs: cleaning, ingestion, merges and report bundles."""
