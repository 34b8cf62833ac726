"""DataFrame operators of the auction jobs and reports."""
