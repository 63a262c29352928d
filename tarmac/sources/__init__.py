"""Readers and writers: landed tables, JSON documents, staged outputs and keyed stores."""
