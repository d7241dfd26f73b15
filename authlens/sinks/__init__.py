"""Writers: the keyed profile table, quarantine tables and message files."""
