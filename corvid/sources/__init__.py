"""Readers for the raw tables and for delimited text inputs."""
