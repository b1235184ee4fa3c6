"""DataFrame-to-DataFrame operators over landing lines and parsed records."""
