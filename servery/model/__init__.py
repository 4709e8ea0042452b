"""Data model definitions: table schemas, dimensions and their SCD types, and edit commands."""
