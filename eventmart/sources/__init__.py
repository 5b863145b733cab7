"""Data sources and sinks: landing files, named tables and dataset directories."""
