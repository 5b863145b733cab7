"""Spark pipelines that turn raw, duplicate and late booking events into validated tables and reports."""

__version__ = "0.1.0"
