"""Jobs that report storage usage and growth."""
