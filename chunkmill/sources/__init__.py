"""Readers: tables, raw text files, JSON documents, uploads, snapshots, file listings."""
