"""Tests for eventmart. All bookings, flights and files in them are synthetic."""
