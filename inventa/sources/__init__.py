"""Readers for landed response tables, JSON records, files and remote endpoints."""
