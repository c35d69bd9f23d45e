"""Sources and sinks: tables, raw JSON Lines files, stop lists, corpus-size files, text files."""
