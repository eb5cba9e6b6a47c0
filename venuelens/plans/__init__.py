"""Queries and jobs that wire the operators to the raw inputs."""
