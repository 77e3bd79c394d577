"""Live tables maintained by streaming queries over the bus."""
