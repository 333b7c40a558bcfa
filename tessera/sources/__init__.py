"""Reading and writing tables and files: catalog-backed layers, CSV landing and export."""
