"""Booking data model: event schema, validation rules and star schema transformations."""
