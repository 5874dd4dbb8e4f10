"""Reading landed tables and feed documents, and writing tables and lake folders."""
