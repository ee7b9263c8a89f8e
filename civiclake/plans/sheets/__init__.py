"""Convert loosely typed spreadsheet records to typed tables and validate their keys."""
