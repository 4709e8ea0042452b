"""The operational layer: the catalogue of people, menus and options, its edits, and its published data."""
