"""Readers and writers: locations, the raw document store and warehouse tables."""
