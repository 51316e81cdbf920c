"""Data mining across managers: sketches, frequent itemsets, similarity search and graphs."""
