"""DataFrame operators that work on any flat table."""
