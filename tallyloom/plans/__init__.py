"""Batch jobs and reports over the history of the topics and the catalog."""
