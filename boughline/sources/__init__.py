"""Sources and sinks: tables, topics, text files and incrementally maintained tables."""
