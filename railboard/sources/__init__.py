"""Sources and sinks: input tables, landing directories, topics, the store and databases."""
