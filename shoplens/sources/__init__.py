"""Readers, ingest with quarantine, and text and topic I/O for the seven logs."""
