"""Business reports built on the star schema and the event history."""
