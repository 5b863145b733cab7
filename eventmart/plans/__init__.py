"""Idempotent batch jobs that load events from landing files into a validated star schema."""
