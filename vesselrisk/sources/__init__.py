"""Readers for the landed inputs and the region configuration."""
