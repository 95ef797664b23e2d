"""Raw input readers and report table storage."""
