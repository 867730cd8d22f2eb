"""Structured Streaming jobs over the shipment topic."""
