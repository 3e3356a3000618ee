"""Reading and writing the agency's tables and exchange files."""
