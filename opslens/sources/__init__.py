"""Readers for the fleet's raw tables, archived files and manifests."""
