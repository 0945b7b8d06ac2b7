"""Detect PII in tables, documents and streams, and replace it with consistent pseudonyms."""
