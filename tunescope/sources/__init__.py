"""Reading and writing the catalogue's tables and files."""
