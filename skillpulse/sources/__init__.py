"""Table sources and sinks: input directories, landed files, the warehouse and databases."""
