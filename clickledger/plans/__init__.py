"""Batch jobs that build, update and publish the data marts."""
