"""Model fitting: reorder models, category encodings, product embeddings and score corrections."""
