"""Multi-stage jobs composed from the operators: ingest, profile refresh, features, detection, workflow."""
