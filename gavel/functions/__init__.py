"""Native column rules: URL, lot-line, price, VIN and time helpers, and exact grouped statistics."""
