"""Continuous jobs: the rule log and detection over event streams."""
