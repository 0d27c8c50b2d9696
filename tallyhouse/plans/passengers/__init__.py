"""Passenger lists: loading, labelling, cohort statistics and survival models."""
