"""Reading tables and statement files; writing result tables."""
