"""Batch jobs that combine operators with sources and sinks, ordered so they can be safely interrupted and rerun."""
