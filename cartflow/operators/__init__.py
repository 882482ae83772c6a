"""General operators: table edits, profiling, ordering, graphs and sketches."""
