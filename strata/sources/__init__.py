"""Inputs and storage: the raw tables, the raw JSON feed and the snapshot store."""
