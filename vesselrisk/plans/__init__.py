"""Compositions of operators into the batch jobs, and one entry point per job."""
