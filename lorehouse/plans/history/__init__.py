"""Jobs that maintain the staging history and use it to reconstruct past states that loads have overwritten."""
