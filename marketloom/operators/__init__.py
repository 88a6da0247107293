"""Domain-agnostic DataFrame operators. All avoid sending a hot key's rows to a single task."""
