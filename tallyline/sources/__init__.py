"""Readers and writers for input tables, the event topic, and the tables that the jobs maintain."""
