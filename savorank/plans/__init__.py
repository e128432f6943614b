"""End-to-end jobs: ingest, single-level and two-level recommendation, retrieval and reranking."""
