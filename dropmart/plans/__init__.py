"""Jobs that read, compute and store: load, marts, full refresh and incremental day refresh."""
