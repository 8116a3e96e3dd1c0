"""Generic, table-agnostic operators that compose with `DataFrame.transform`."""
