"""Idempotent jobs that validate their input, run operators and publish the results."""
