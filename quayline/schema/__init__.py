"""Schema definitions: source columns, the seven store tables and their integrity rules."""
