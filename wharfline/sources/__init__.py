"""Sources: the stage listing, landed records and CSV files."""
