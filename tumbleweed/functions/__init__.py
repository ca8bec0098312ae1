"""Column expressions used by the operators: splitting, times, rendering."""
