"""Reading and writing files and relational tables."""
