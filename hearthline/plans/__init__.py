"""Batch jobs. Each takes paths and parameters, and publishes its outputs together under one folder."""
