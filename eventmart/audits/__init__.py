"""Data quality audits for dropped, superseded and invalid records in each layer."""
