"""Contact data across tables: combined lists, exports and duplicate detection."""
