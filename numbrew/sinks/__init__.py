"""Writers: text lines, run-labelled output folders, atomic publication."""
