"""Table reads and writes, and HTML extraction."""
