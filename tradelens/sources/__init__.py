"""Readers and writers: tables, the quote store, trade CSVs, document files."""
