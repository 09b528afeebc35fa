"""Restartable batch jobs that read from input paths and publish to output directories."""
