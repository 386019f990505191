"""Table readers, stop lists, and text-file readers and writers."""
