"""Readers and writers for table directories, the store, landed files, databases and the API."""
