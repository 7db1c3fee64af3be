"""Read tables, control files and key-value exports, and publish job outputs."""
