"""Read inputs with explicit schemas and persist tables between runs."""
