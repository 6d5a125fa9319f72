"""Batch jobs that load deliveries into the data lake and the warehouse."""
