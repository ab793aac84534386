"""Warehouse job entry points: pipeline runs, maintenance, monitoring and raw file processing."""
