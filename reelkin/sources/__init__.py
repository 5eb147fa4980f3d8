"""Data I/O: schemas, file utilities, persisted splits and stages, and updatable tables."""
