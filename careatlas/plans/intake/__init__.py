"""Source file inspection using the line archive: headers, audits, extracts and series."""
