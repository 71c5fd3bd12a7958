"""Reading landed tables and publishing report tables."""
